"""Near copies are compared part by part, so that their sets aren't all on disk twice."""

from __future__ import annotations

from jobtide.llm import near_copies


def test_no_join_holds_most_of_the_pairs(spark, monkeypatch):
    # texts made up for the test: forty groups of three near copies
    rows = [(3 * g + k, " ".join(f"w{g}x{i}" for i in range(100)) + f" end{k}") for g in range(40) for k in range(3)]
    compared, plain = [], near_copies._compared

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return plain(pairs, sets, percent)

    monkeypatch.setattr(near_copies, "_compared", counted)
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 3 for i, _ in rows}
    assert 2 * max(compared) < sum(compared)
