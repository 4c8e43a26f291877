"""Generators and array expressions: packed text to rows, vectors to grids."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_pieces(c: str | Column, sep: str, trim: bool = False) -> Column:
    """The text split on the literal ``sep``, empty pieces dropped.

    Null text gives null.  With ``trim`` each piece loses its surrounding
    white space before the empty test.
    """
    parts = F.split(_col(c), re.escape(sep))
    if trim:
        parts = F.transform(parts, lambda p: F.trim(p))
    return F.filter(parts, lambda p: F.length(p) > 0)


def split_explode(df: DataFrame, key_cols: list[str], c: str, sep: str, out: str = "token",
                  pos: str | None = None, trim: bool = False) -> DataFrame:
    """One ``(key..., [pos,] token)`` row per non-empty piece of ``c``.

    Repeats are kept; ``pos`` is the 0-based place among the kept pieces.
    """
    pieces = split_pieces(c, sep, trim)
    keys = [F.col(k) for k in key_cols]
    if pos:
        return df.select(*keys, F.posexplode(pieces).alias(pos, out)).withColumn(pos, F.col(pos).cast("int"))
    return df.select(*keys, F.explode(pieces).alias(out))


def vector_to_grid(df: DataFrame, key_cols: list[str], c: str, width: int,
                   value: str = "value") -> DataFrame:
    """Flat row-major vectors as ``(key..., row, col, value)`` cells."""
    exploded = df.select(*[F.col(k) for k in key_cols], F.posexplode(c).alias("_pos", value))
    return exploded.select(
        *key_cols,
        F.floor(F.col("_pos") / width).cast("int").alias("row"),
        F.pmod(F.col("_pos"), F.lit(width)).cast("int").alias("col"),
        value)


def argmax_index(c: str | Column) -> Column:
    """0-based position of the largest element; ties go to the first."""
    arr = _col(c)
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")
