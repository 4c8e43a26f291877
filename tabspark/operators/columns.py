"""Column-level table operators: conforming drifting schemas, projecting,
filling and imputing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_versions(df: DataFrame, version_col: str, renames: dict, columns: Sequence[tuple[str, str]],
                     keep: Sequence[str] = ()) -> DataFrame:
    """Harmonise rows whose column names drift between versions, in one pass.

    ``renames`` maps each version to ``{canonical: source}``; a canonical
    column not renamed for a version is read under its own name when the
    table has it, else it is null for that version.  ``columns`` lists
    ``(canonical, type)`` in output order.  Rows of versions not in
    ``renames`` are dropped.  The result is one projection with a ``CASE`` per
    column, so the table is scanned once rather than once per version.
    """
    have = set(df.columns)
    v = F.col(version_col)
    exprs: list[Column] = [F.col(k) for k in keep]
    for name, dtype in columns:
        expr = None
        for version, mapping in renames.items():
            src = mapping.get(name, name)
            val = F.col(src).cast(dtype) if src in have else F.lit(None).cast(dtype)
            expr = F.when(v == version, val) if expr is None else expr.when(v == version, val)
        exprs.append(expr.alias(name))
    return df.where(v.isin(list(renames))).select(*exprs)


def conform_schema(df: DataFrame, renames: dict[str, str], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Rename (``{canonical: source}``), add absent columns as null, fix the order."""
    have = set(df.columns)
    exprs = []
    for name, dtype in columns:
        src = renames.get(name, name)
        exprs.append((F.col(src).cast(dtype) if src in have else F.lit(None).cast(dtype)).alias(name))
    return df.select(*exprs)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def column_range(df: DataFrame, first: str, last: str) -> list[str]:
    """Column names from ``first`` to ``last`` inclusive, in table order."""
    cols = df.columns
    return cols[cols.index(first):cols.index(last) + 1]


def fill_text(df: DataFrame, value: str = "Unknown") -> DataFrame:
    """Replace nulls in text columns only; numeric columns keep their nulls."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.na.fill(value, subset=text) if text else df


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace nulls with each column's mean over its non-null values.

    The means are one aggregate (a few scalars); a column without values
    stays null.
    """
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).collect()[0]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(row[c]).cast("double")) for c in cols})


def cast_by_type(df: DataFrame, source_type: type, target: str) -> DataFrame:
    """Cast every column of ``source_type`` (e.g. ``BooleanType``) to ``target``."""
    return df.select(*[F.col(f.name).cast(target).alias(f.name) if isinstance(f.dataType, source_type)
                       else F.col(f.name) for f in df.schema.fields])


def not_equal_null_safe(col: str, value) -> Column:
    """``col != value`` that keeps rows where ``col`` is null."""
    return ~F.col(col).eqNullSafe(F.lit(value))
