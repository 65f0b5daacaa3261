"""Delete passages of whole lines that an earlier document, or the same one, already holds.

A stretch is the shortest run of lines from some line onwards, or up to it,
with enough words.  Its smallest line hash is its fingerprint, so two texts
that share enough lines in a row are sure to share a fingerprint.  Stretches
are joined on recurring fingerprints, and a match reaches as far both ways as
the stretches around it are equal.  Of equal stretches the first stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from jobtide.llm.frames import document, passing, utf8, with_arrow_columns, with_spans, written

STRETCH = "array<struct<first: int, last: int, fingerprint: bigint, stretch: bigint>>"


def stretches(text: bytes, min_words: int) -> list[dict]:
    """The stretches of a text; lines without a word are passed over."""
    places, words, hashes = [], [], []
    for place, line in enumerate(text.split(b"\n")):
        if n := len(line.split()):
            places.append(place)
            words.append(n)
            hashes.append(xxh3_64_intdigest(line) >> 1)
    if sum(words) < min_words:
        return []
    ends = np.cumsum([0, *words])
    onwards = np.searchsorted(ends, ends[:-1] + min_words)  # the line after which enough words are in
    upto = np.searchsorted(ends, ends[1:] - min_words, side="right") - 1
    runs = {(i, int(j)) for i, j in enumerate(onwards) if j < len(ends)}
    runs |= {(int(i), j + 1) for j, i in enumerate(upto) if i >= 0}
    packed = np.array(hashes, dtype=np.int64).tobytes()
    return [{"first": places[i], "last": places[j - 1], "fingerprint": min(hashes[i:j]),
             "stretch": xxh3_64_intdigest(packed[8 * i:8 * j]) >> 1} for i, j in sorted(runs)]


def without(text: bytes | None, spans: list[dict] | None) -> tuple[str | None, int]:
    """The text without the lines of ``spans``, and how many lines went."""
    if text is None or not spans:
        return None if text is None else text.decode("utf-8", "replace"), 0
    lines = text.split(b"\n")
    edges = np.zeros(len(lines) + 1, dtype=np.int64)
    for s in spans:
        edges[s["first"]] += 1
        edges[s["last"] + 1] -= 1
    gone = np.cumsum(edges[:-1]) > 0
    return b"\n".join(x for x, g in zip(lines, gone, strict=True) if not g).decode("utf-8", "replace"), int(gone.sum())


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """Per document with repeated passages: ``doc``, as ``document`` gives it, and ``spans`` of line numbers."""
    found = with_arrow_columns(docs.select(document(key, text).alias("doc"), F.col(text).alias("whole")), {"whole": "string"},
                               f"runs {STRETCH}", lambda texts: [[stretches(t or b"", min_words) for t in utf8(texts)]],
                               drop=("whole",))
    place = F.struct("doc", "first", "last")
    with passing(found.select("doc", F.inline("runs")), "line-marks") as marks:
        recurring = (marks.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b"))
                     .where(F.col("a") != F.col("b")).select("fingerprint"))
        matched = marks.join(recurring, "fingerprint")
        earliest = (matched.groupBy("stretch").agg(F.min(place).alias("a"), F.max(place).alias("b"))
                    .where(F.col("a") != F.col("b")).select("stretch", F.col("a").alias("origin")))
        later = matched.join(earliest, "stretch").where(
            (F.col("doc") > F.col("origin.doc"))
            | ((F.col("doc") == F.col("origin.doc")) & (F.col("first") > F.col("origin.last"))))
        return written(later.groupBy("doc")
                       .agg(F.collect_set(F.struct("first", "last")).alias("spans")), "line-spans")


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           min_words: int = 50) -> DataFrame:
    """``docs`` with repeated passages deleted from ``text`` and their lines counted in ``removed_lines``.

    A passage is consecutive lines, equal byte for byte, with ``min_words``
    words or more; lines without words don't part it.  The first document by
    ``key`` keeps it; those without a key come last, and a hash of the text
    orders texts under one key.  A null text stays null.  Rows with the same
    key and text count as one document, so neither loses lines to the other.
    """
    spans = repeated_passages(docs, key, text, min_words)
    marked = with_spans(docs, spans, key, text)

    def shorten(texts: pa.Array, gone: pa.Array) -> list:
        pairs = [without(t, s) for t, s in zip(utf8(texts), gone.to_pylist(), strict=True)]
        return [[p[0] for p in pairs], [p[1] for p in pairs]]

    cut = with_arrow_columns(marked, {text: "string", "__spans": "array<struct<first: int, last: int>>"},
                             f"`{text}` string, removed_lines int", shorten, drop=("__spans",))
    return cut.select(*[c for c in docs.columns if c.lower() != "removed_lines"], "removed_lines")
