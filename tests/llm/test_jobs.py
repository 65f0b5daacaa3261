"""Columns of the corpus jobs over small written tables."""

from __future__ import annotations

import hashlib

import pytest

from jobtide.llm import jobs


# all addresses and numbers are made up for the test
TEXTS = [
    "Write to ann@example.org or bob.b@mail.example.com, server 10.0.0.256 or 10.0.0.25.",
    "Card 4111 1111 1111 1111, call +353 1 234 5678.", "10.0.0.1 and 4111111111111111", "nothing here", "", None]
USUAL = [["email:9:24", "email:28:50", "ip:73:82"], ["card:5:24", "phone:31:46"], ["ip:0:8", "card:13:29"], [], [], []]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return path


def test_personal_data_counts_and_places(spark, folder):
    for row in jobs.personal_data(spark, folder).collect():
        usual = USUAL[row.doc_id]
        counts = [sum(s.startswith(kind + ":") for s in usual) for kind in ("email", "ip", "card", "phone")]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == counts
        assert row.base_sha256 == hashlib.sha256(",".join(usual).encode()).hexdigest()
        assert set(usual) <= set(row.spans.split(",")) | {""}


def test_token_counts_mark_long_documents(spark, folder):
    rows = {r.doc_id: r for r in jobs.document_token_counts(spark, folder).collect()}
    assert rows[5].n_tokens == 0 and rows[5].n_bytes == 0 and not rows[0].over_limit
