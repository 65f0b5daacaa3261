"""Set operations and keyed merges over DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates.

    Columns (and nested struct fields) missing from one frame are filled with
    NULL, so drift in fields a frame does not carry is harmless.
    """
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def merge_by_key(target: DataFrame, batch: DataFrame, key: str | list[str]) -> DataFrame:
    """Upsert: every key present in ``batch`` replaces all its target rows."""
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))
