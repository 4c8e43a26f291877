"""Feature encoding: multi-hot and one-hot maps, scaling, assembling.

Encodings whose columns depend on the data first fit a vocabulary with one
distributed ``distinct``, then a single projection applies it.  The encoded
values are returned as a ``MAP<STRING,INT>`` column, which keeps the schema
stable whatever the vocabulary, and can be expanded to plain columns with
``expand_map``.  Every encoded row holds the whole vocabulary, so one that fits
into a row also fits the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabspark.functions.arrays import split_pieces


def text_array(values: Sequence[str]) -> Column:
    """A constant array of any number of texts, as a single literal."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def token_vocabulary(df: DataFrame, col: str, sep: str, trim: bool = False) -> list[str]:
    """Sorted distinct non-empty pieces of ``col`` split on ``sep``."""
    pieces = df.select(F.explode(split_pieces(col, sep, trim)).alias("t")).distinct()
    return sorted(r["t"] for r in pieces.collect())


def multi_hot_map(col: str | Column, vocabulary: Sequence[str], sep: str) -> Column:
    """``MAP<STRING,INT>``: 1 for each vocabulary token the text holds, else 0.

    Null text gives all zeros.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.coalesce(split_pieces(c, sep), F.array().cast("array<string>"))
    keys = text_array(vocabulary)
    # The outer transform splits the text once, not once for every key.
    vals = F.transform(F.array(pieces), lambda held: F.transform(keys, lambda k: F.array_contains(held, k).cast("int")))
    return F.map_from_arrays(keys, vals[0])


def category_vocabularies(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each column, from one unpivot."""
    if not cols:
        return {}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(f"`{c}`").cast("string").alias("v")) for c in cols
    ])).alias("p")).select("p.c", "p.v").where(F.col("v").isNotNull()).distinct()
    vocab: dict[str, list[str]] = {c: [] for c in cols}
    for r in long.collect():
        vocab[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in vocab.items()}


def one_hot_map(vocabularies: dict[str, list[str]], drop_first: bool = True,
                prefix_sep: str = "_") -> Column:
    """``MAP<STRING,INT>`` of ``<col>_<value>`` indicators.

    With ``drop_first`` the smallest level of each column is left out.  Null
    gives zeros.
    """
    kept = {c: levels[1:] if drop_first else levels for c, levels in vocabularies.items()}
    if not any(kept.values()):
        return F.create_map().cast("map<string,int>")

    def flags(c: str) -> Column:
        return F.transform(text_array(kept[c]), lambda v: F.col(f"`{c}`").cast("string").eqNullSafe(v).cast("int"))

    return F.map_from_arrays(text_array([f"{c}{prefix_sep}{v}" for c, levels in kept.items() for v in levels]),
                             F.concat(*map(flags, kept)))


def expand_map(df: DataFrame, col: str, keys: Sequence[str], default: int = 0) -> DataFrame:
    """Turn map entries into plain columns named by their keys (absent -> default)."""
    return df.withColumns({k: F.coalesce(F.try_element_at(F.col(col), F.lit(k)), F.lit(default))
                           for k in keys})
