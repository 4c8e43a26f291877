"""What differs between two copies of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One ``(key, change, changed_columns)`` row per key whose rows differ between two copies of a table.

    ``change`` is 'added', 'removed' or 'changed'; only changed keys name their columns, in
    table order.  Two nulls are equal.  Where a key has several rows, these are compared as a whole, in
    any order.  Each copy is grouped by key, and the join reuses that partitioning.
    """
    columns = [c for c in after.columns if c != key]

    def grouped(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*columns))).alias(name))

    old, new = F.col("_old"), F.col("_new")
    differing = F.array_compact(F.array(*[
        F.when(~old.getField(c).eqNullSafe(new.getField(c)), F.lit(c)) for c in columns]))
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    return grouped(before, "_old").join(grouped(after, "_new"), key, "full").where(~old.eqNullSafe(new)).select(
        key, change.alias("change"), F.when(change == "changed", differing).alias("changed_columns"))
