"""Score documents for quality with boosted trees over statistics of their text."""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.boosting import fit
from jobtide.llm.frames import utf8, with_arrow_columns, written

STATISTICS = ["bytes", "words", "word_length", "capitals", "digits", "stops", "marks", "symbols", "beyond_ascii",
              "distinct_words", "doubled_words", "lines", "distinct_lines", "capital_starts"]
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"", b"!|", b"#$%&*<>{}[]()=_~^\\/+@", bytes(range(128, 256))]


def statistics(text: bytes) -> list[float]:
    """The numbers that ``STATISTICS`` names, over the whole text; all 0 for an empty one."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    capitals, digits, stops, marks, symbols, beyond = (counts[list(c)].sum() / len(text) for c in CLASSES)
    lines = [line for line in text.split(b"\n") if line]
    n = len(words)
    return [np.log1p(len(text)), np.log1p(n), len(text) / n, capitals, digits, stops, marks, symbols, beyond,
            len(set(words)) / n, sum(map(eq, words, words[1:])) / n, len(lines) / n,
            len(set(lines)) / len(lines), sum(map(bytes.istitle, words)) / n]


def scored(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
           most_examples: int = 20_000) -> DataFrame:
    """Per document: ``key`` and ``score``, the probability of label 1.

    The trees learn from at most ``most_examples`` rows of ``labels``, taken by
    a hash of the key; rows without a label or a document are passed over.
    Null, empty and repeated documents are scored like any other.
    """
    described = written(with_arrow_columns(
        docs.select(key, text), {text: "string"}, "statistics array<double>",
        lambda t: [[statistics(x or b"") for x in utf8(t)]], drop=(text,)), "text-statistics")
    examples = (described.join(labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("__label")), key)
                .orderBy(F.xxhash64(key), key).limit(most_examples).select("statistics", "__label").toPandas())
    trees = fit(np.array(examples["statistics"].tolist(), dtype=float).reshape(-1, len(STATISTICS)),
                examples["__label"].to_numpy(dtype=float))

    def score(rows: pa.Array) -> list:
        return [trees.score(rows.flatten().to_numpy().reshape(len(rows), len(STATISTICS)))]

    return with_arrow_columns(described, {"statistics": "array<double>"}, "score double", score, drop=("statistics",))
