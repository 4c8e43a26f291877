"""The dump loader against a line-by-line reading of invented dumps."""

import gzip
import math
import re

import pytest

from tabspark.sources.dumps import NUMBER_TYPES, load_dumps

HEADER = ["tconst", "primaryTitle", "isAdult", "startYear", "runtimeMinutes", "averageRating", "ordering"]
LINES = [
    ["tt1", 'The "Best', "0", "1999", "90", "7.5", "1"],
    ["tt2", 'a \\ b"', "1", " 2001 ", "90.5", "-3", "-2"],
    ["tt3", "\\N", "", "2147483648", "1e3", "9" * 60, "1.0"],
    ["tt4", "NA", "x", "\\N", "90min", "7,5", "+1"],
    ["tt1", 'The "Best', "0", "1999", "90", "7.5", "1"],
    ["tt5", " spaced ", "٣", "007", ".5", "5.", "-2147483648"],
    ["tt6"], ["", "", "", "", "", "", ""]]


def plain_value(text, kind):
    if text in (None, "", "\\N") or kind == "STRING":
        return None if text in ("", "\\N") else text
    text = text.strip()
    if kind == "INT":
        return int(text) if re.fullmatch("-?[0-9]+", text) and -2**31 <= int(text) < 2**31 else None
    value = float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else math.inf
    return value if abs(value) < (3.5e38 if kind == "FLOAT" else math.inf) else None


def write(path, lines):
    with gzip.open(path, "wt", encoding="utf-8", newline="") as file:
        file.write("".join("\t".join(line) + "\n" for line in lines))


def test_columns_and_counts_equal_a_plain_reading(spark, tmp_path):
    (tmp_path / "many").mkdir()
    write(tmp_path / "one.tsv.gz", [HEADER, *LINES])
    write(tmp_path / "many" / "a.gz", [HEADER, *LINES[:3]])
    write(tmp_path / "many" / "b.gz", [HEADER, *LINES[3:]])
    write(tmp_path / "none.tsv.gz", [HEADER])
    dumps = {"one": f"{tmp_path}/one.tsv.gz", "many": f"{tmp_path}/many", "none": f"{tmp_path}/none.tsv.gz"}
    report = {(row.dump, row.column_name): tuple(row)[2:] for row in load_dumps(spark, dumps, f"{tmp_path}/typed").collect()}
    kinds = [NUMBER_TYPES.get(name, "STRING") for name in HEADER]
    padded = [[*line, *[None] * (len(HEADER) - len(line))] for line in LINES]
    want = [[plain_value(text, kind) for text, kind in zip(line, kinds)] for line in padded]
    for name in ("one", "many"):
        stored = spark.read.parquet(f"{tmp_path}/typed/{name}.parquet")
        assert sorted(map(str, map(list, stored.collect()))) == sorted(map(str, want))
        for i, (column, kind) in enumerate(zip(HEADER, kinds)):
            filled = sum(row[i] is not None for row in want)
            given = sum(line[i] not in (None, "", "\\N") for line in padded)
            assert report[name, column] == (kind, len(LINES), filled, given - filled)
    assert all(report["none", column][1:] == (0, 0, 0) for column in HEADER)


def test_loading_again_replaces_the_table(spark, tmp_path):
    for lines in (LINES, LINES[:2]):
        write(tmp_path / "d.gz", [HEADER, *lines])
        load_dumps(spark, {"d": f"{tmp_path}/d.gz"}, f"{tmp_path}/typed")
        assert spark.read.parquet(f"{tmp_path}/typed/d.parquet").count() == len(lines)


def test_a_missing_dump_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_dumps(spark, {"d": f"{tmp_path}/nothing"}, f"{tmp_path}/typed")
