"""The corpus operators as jobs over stored tables, with their production settings.

Each job takes (spark, tables_dir) and returns one row per document or page,
with digests in place of long results where a reader only needs to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import (benchmarks, host_rules, lines, near_copies, pieces, private_data, quality, repeats,
                         shards, token_counts, urls, whitening)
from jobtide.sources.tables import read_table

SHARDS = 40

# what is allowed or blocked by host and path, whatever the list of addresses says
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]
BLOCKED_HOST_TERMS = "adult|casino|porn|spam"


MOST_TOKENS = 2048


def model_file(name: str = "piece_bpe_32k.model") -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, the shards nearly equal in bytes."""
    placed = shards.balanced_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark items."""
    found = benchmarks.contamination(read_table(spark, tables_dir, "documents"),
                                     read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = pieces.encode_and_decode(docs, pieces.load_vocabulary(model_file()), drop=("text",))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's rule measures and whether the rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return host_rules.judged(docs, drop=("text",)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the labels is held out to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = quality.scored(read_table(spark, tables_dir, "documents"),
                            read_table(spark, tables_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of lines that earlier ones hold."""
    return lines.without_repeated_lines(read_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rules and by the addresses seen on blocked hosts."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    host, path = urls.host_of(F.col("url")), urls.path_of(F.col("url"))
    listed = pages.where(host.rlike(BLOCKED_HOST_TERMS)).select(urls.canonical(host, path))
    return urls.judged_urls(pages, listed, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts that share nine tenths of their three-word shingles."""
    groups = near_copies.near_copies(read_table(spark, tables_dir, "documents"), words=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places, as kind:start:end."""
    found = private_data.private_spans(read_table(spark, tables_dir, "documents"))
    kinds = F.array(*[F.lit(k) for k in private_data.KINDS])

    def listed(spans):
        return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
            ":", F.get(kinds, s["kind"]), s["first"].cast("string"), s["last"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("usual", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(i).alias(f"n_{k}") for i, k in enumerate(private_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("usual")), 256).alias("base_sha256"),
                        listed(F.concat("usual", "added")).alias("spans"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats strings of 100 bytes, and a digest of what is left."""
    left = repeats.without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding's four principal components, with unit variance."""
    found = whitening.whitened(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size in bytes and lower-case tokens, and whether it is too long for one context."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    merges = token_counts.load_merges(model_file("word_bpe_49k.json"))
    counted = token_counts.with_token_counts(docs, merges, drop=("text",))
    return counted.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)
