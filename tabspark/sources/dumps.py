"""Loads compressed tab-separated title dumps into typed Parquet tables.

The dumps have a header line and no quoting: quotes and backslashes are ordinary
characters, and only ``\\N`` and an empty cell mean a missing value.  So lines are split
at tabs, not parsed as CSV, and no stray quote swallows the cells after it.

Each dump is read once.  What its columns held is counted while the typed rows are
written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabspark.sources.stages import write_parquet
from tabspark.sources.tables import DUMP_NULL

#: Types of the columns that hold numbers; all others are text.
NUMBER_TYPES = {
    "isAdult": "INT", "startYear": "INT", "endYear": "INT", "birthYear": "INT", "deathYear": "INT",
    "numVotes": "INT", "ordering": "INT", "averageRating": "FLOAT", "runtimeMinutes": "DOUBLE"}
WHITE_SPACE = " \t\n\x0b\f\r"
REPORT_SCHEMA = "dump string, column_name string, type string, rows long, filled long, unreadable long"


def typed_cell(cell: Column, kind: str) -> Column:
    """A dump's cell as a value of ``kind``; null if it is missing, unreadable or out of range.

    Numbers are digits with an optional minus, in FLOAT and DOUBLE also with a decimal part.
    """
    if kind == "STRING":
        return cell
    text = F.btrim(cell, F.lit(WHITE_SPACE))
    pattern = r"\A-?[0-9]+\z" if kind == "INT" else r"\A-?[0-9]+(\.[0-9]+)?\z"
    value = F.when(text.rlike(pattern), text).try_cast(kind.lower())
    return value if kind == "INT" else F.when(F.abs(value) < float("inf"), value)


def read_lines(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Cells of a dump's lines as one array column, without the header, and the names in the header.

    ``path`` is a file or a folder of them, each with the same header.  A compressed file can't be split
    for reading, so its lines are dealt to all cores before they are parsed.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    first = lines.first()
    header = first["value"] if first else ""
    lines = lines.where(F.col("value") != header).repartition(spark.sparkContext.defaultParallelism)
    return lines.select(F.split("value", "\t", -1).alias("cells")), header.rstrip("\r").split("\t")


def load_dump(spark: SparkSession, path: str, target: str) -> list[tuple[str, str, int, int, int]]:
    """Store the dump at ``path`` as a typed table at ``target``, replacing an earlier copy.

    Returns a (column, type, rows, filled, unreadable) for each column: its typed values that aren't
    null, and cells that hold something that its type can't.  Missing cells of a short line are null.
    """
    lines, names = read_lines(spark, path)
    kinds = [NUMBER_TYPES.get(name, "STRING") for name in names]
    cells = [F.nullif(F.nullif(F.get("cells", F.lit(i)), F.lit(DUMP_NULL)), F.lit("")) for i in range(len(names))]
    given = lines.select(*[cell.alias(f"_{i}") for i, cell in enumerate(cells)])
    typed = given.select("*", *[typed_cell(F.col(f"_{i}"), kind).alias(name) for i, (name, kind) in enumerate(zip(names, kinds))])
    seen = Observation()
    typed = typed.observe(
        seen, F.count(F.lit(1)).alias("rows"), *[F.count(f"`{name}`").alias(f"filled_{i}") for i, name in enumerate(names)],
        *[F.count(f"_{i}").alias(f"given_{i}") for i in range(len(names))])
    write_parquet(typed.select(*[f"`{name}`" for name in names]), target)
    counts = seen.get
    return [(name, kind, counts["rows"], counts[f"filled_{i}"], counts[f"given_{i}"] - counts[f"filled_{i}"])
            for i, (name, kind) in enumerate(zip(names, kinds))]


def load_dumps(spark: SparkSession, dumps: dict[str, str], folder: str) -> DataFrame:
    """Store each dump (name: path) as a typed table in ``folder`` and report what its columns held."""
    rows = [(name, *column) for name, path in dumps.items() for column in load_dump(spark, path, f"{folder}/{name}.parquet")]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
