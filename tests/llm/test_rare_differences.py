"""Versions of one text that have drifted apart aren't compared pair by pair."""

from __future__ import annotations

import random

from jobtide.llm import near_copies


def test_versions_with_edits_of_their_own_do_not_meet(spark, monkeypatch):
    # texts made up for the test: thirty versions, too far apart to be near copies, and a near copy of every tenth
    draw, rows = random.Random(5), []
    for version in range(30):
        text = [f"w{i}" for i in range(600)]
        for edit in draw.sample(range(600), 30):
            text[edit] = f"v{version}x{edit}"
        rows.append((version, " ".join(text)))
        if version % 10 == 0:
            rows.append((100 + version, " ".join([*text, "end"])))
    found, plain = [], near_copies._through_differences

    def counted(*args):
        pairs = plain(*args)
        found.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_copies, "_through_differences", counted)
    groups = near_copies.near_copies(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {r.doc_id: r.component_id for r in groups} == {i: i % 100 for i, _ in rows}
    assert sum(found) < 2 * len(rows)
