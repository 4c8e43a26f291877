"""Rows of the first HTML table of stored web pages, as a Spark job.

Each page is handled by column expressions (regular expressions on the
JVM), so pages are processed in parallel wherever they are stored and no
HTML parser runs in Python.  Comments and scripts are removed before
looking for the table, since they may hold table markup of their own.

Pages that yield no usable table are quarantined with a reason instead of
being dropped silently: ``empty`` (blank page), ``no_table`` (no table
outside comments and scripts) or ``row_too_wide`` (a data row with more
cells than there are headers).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabspark.functions.text import strip_tags, trim_space

# One pattern, so that whichever opens first hides what stands inside it.
_HIDDEN = r"(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)"
_TABLE = r"(?is)<table\b[^>]*>(.*?)(</table\s*>|$)"
_ROW = r"(?is)<tr\b[^>]*>(.*?)(?=<tr\b|$)"
_HEADER_CELL = r"(?is)<th\b[^>]*>(.*?)(?=</th\s*>|<th\b|<td\b|</tr\s*>|$)"
_DATA_CELL = r"(?is)<td\b[^>]*>(.*?)(?=</td\s*>|<td\b|<th\b|</tr\s*>|$)"


def clean_cell(c: Column) -> Column:
    """Cell text: tags removed, entities decoded, outer white space trimmed."""
    return trim_space(strip_tags(c))


def _cells(row: Column, pattern: str) -> Column:
    return F.transform(F.regexp_extract_all(row, F.lit(pattern), 1), clean_cell)


def parse_first_table(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``_reason``, ``_headers`` and ``_rows`` (cells per data row) to pages.

    ``_reason`` is null for a usable page.  Headers are the cleaned ``th``
    texts of the whole table; every ``tr`` after the first is a data row of
    cleaned ``td`` texts, unless it holds headers only.
    """
    # Parsing is CPU-bound per page: a few large files would otherwise be
    # parsed by a few tasks, so they are spread over the cluster's cores.
    spark = pages.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        pages = pages.repartition(cores)
    h = F.col(html)
    visible = F.regexp_replace(h, _HIDDEN, "")
    parsed = pages.withColumn("_visible", visible)
    has_table = F.col("_visible").rlike(r"(?i)<table\b")
    table = F.regexp_extract(F.col("_visible"), _TABLE, 1)
    rows = F.regexp_extract_all(table, F.lit(_ROW), 1)
    parsed = parsed.withColumn("_trs", F.when(has_table, rows))
    headers = F.flatten(F.transform("_trs", lambda r: _cells(r, _HEADER_CELL)))
    later = F.slice(F.col("_trs"), 2, F.greatest(F.size("_trs") - 1, F.lit(0)))
    only_headers = lambda r: r.rlike(r"(?i)<th\b") & ~r.rlike(r"(?i)<td\b")
    data = F.transform(F.filter(later, lambda r: ~only_headers(r)), lambda r: _cells(r, _DATA_CELL))
    parsed = parsed.withColumn("_headers", F.when(F.size("_trs") > 0, headers)
                               .otherwise(F.array().cast("array<string>")))
    parsed = parsed.withColumn("_rows", F.when(F.size("_trs") > 1, data)
                               .otherwise(F.array().cast("array<array<string>>")))
    too_wide = F.exists("_rows", lambda r: F.size(r) > F.size("_headers"))
    reason = (F.when(h.isNull() | h.rlike(r"^[\s ]*$"), F.lit("empty"))
              .when(~has_table, F.lit("no_table"))
              .when(too_wide, F.lit("row_too_wide")))
    return parsed.withColumn("_reason", reason).drop("_visible", "_trs")


def table_rows(parsed: DataFrame, keep: list[str], header_map: dict[str, str]) -> DataFrame:
    """One row per data row of usable pages: ``keep`` columns, ``row_number``,
    then one column per wanted header (``header_map``: header -> column).

    A cell missing from a short row, or a header the table lacks, is null.
    """
    # Rejected pages are skipped by exploding nothing for them rather than by
    # a filter: a filter on ``_reason`` would be pushed below the parse with
    # the whole regular-expression pipeline inlined, parsing every page again.
    usable = F.when(F.col("_reason").isNull(), F.col("_rows"))
    exploded = parsed.select(*keep, "_headers", F.posexplode(usable).alias("_pos", "_cells"))

    def cell(header: str) -> Column:
        idx = F.array_position(F.col("_headers"), header)
        return F.when((idx > 0) & (idx <= F.size("_cells")), F.element_at(F.col("_cells"), idx.cast("int")))

    return exploded.select(*keep[:1], (F.col("_pos") + 1).cast("int").alias("row_number"), *keep[1:],
                           *[cell(hd).alias(col) for hd, col in header_map.items()])


def rejects(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Pages without a usable table, with the reason."""
    # Exploded rather than filtered, for the reason given in ``table_rows``.
    reason = F.when(F.col("_reason").isNotNull(), F.array(F.col("_reason")))
    return parsed.select(*keep, F.explode(reason).alias("reason"))
