"""Filter documents by id without shuffling the text of non-matching rows.

The ids are hashed into a fixed-size bitmap, which is broadcast as a Bloom filter. Only rows whose
bit is set reach the exact join. With very many ids it saturates, degrading to a plain join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bitmap has at most this many rows of two longs, regardless of the number of ids.
_BITMAP_WORDS = 2**20


def _place(key: Column) -> tuple[Column, Column]:
    hashed = F.xxhash64(key)
    shift = F.shiftrightunsigned(hashed, 58).cast("int")
    return F.pmod(hashed, _BITMAP_WORDS), F.call_function(
        "shiftleft", F.lit(1).cast("long"), shift
    )


def _bitmap_join(rows: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    word_index, bit_mask = _place(ids[0])
    bitmap = ids.groupBy(word_index.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))
    word_index, bit_mask = _place(rows[key])
    is_set = (word_index == bitmap["word"]) & (bitmap["bits"].bitwiseAND(bit_mask) != 0)
    return rows.join(F.broadcast(bitmap), is_set, how)


def filter_by_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in the first column of ``ids``, which should be cheap to read."""
    return _bitmap_join(rows, ids, key, "left_semi").join(
        ids, rows[key] == ids[0], "left_semi"
    )


def exclude_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is in ``ids``. This is the complement of :func:`filter_by_ids`."""
    candidates = _bitmap_join(rows, ids, key, "left_semi")
    false_positives = candidates.join(ids, rows[key] == ids[0], "left_anti")
    return _bitmap_join(rows, ids, key, "left_anti").union(false_positives)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
