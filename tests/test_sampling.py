"""Class caps, splits and text decoding on invented rows."""

import html
import math
from collections import defaultdict

from pyspark.sql import functions as F

from tabspark.functions.text import strip_tags
from tabspark.operators.sampling import seeded_hash, split_wide_rows, stratified_cap, train_test_split


def test_capped_classes_are_the_first_rows_in_hash_order(spark):
    df = spark.range(9000).select("id", F.when(F.col("id") % 9 > 0, F.lit("big")).when(F.col("id") % 27 > 0, F.lit("small")).alias("kind"))
    order = defaultdict(list)
    for row in df.withColumn("h", seeded_hash("cap-42", "id")).orderBy("h", "id").collect():
        order[row.kind].append(row.id)
    assert set(order) == {"big", "small", None}
    for cap in (500, 5000, 1):
        got = defaultdict(set)
        for row in stratified_cap(df, "kind", cap, ["id"], bits=4).collect():
            got[row.kind].add(row.id)
        assert got == {kind: set(ids[:cap]) for kind, ids in order.items()}
    assert stratified_cap(df.limit(0), "kind", 5, ["id"]).count() == 0


def test_copies_of_a_row_count_one_by_one(spark):
    df = spark.createDataFrame([(1, "a")] * 50 + [(2, "a")], "id int, kind string")
    assert stratified_cap(df, "kind", 20, ["id"]).count() == 20


def test_entities_are_decoded_once(spark):
    texts = ["Caf&eacute; &#8217;x&#8217;", "&amp;lt; &lt;b&gt; <i>y</i>", "a & b &unknown; &#x1F600;!", "&nbsp;x&#160;", "&", "", "x&NotEqualTilde;y"]
    got = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("t", strip_tags("t").alias("out")).collect()
    assert [row.out for row in got] == [html.unescape(row.t.replace("<i>", "").replace("</i>", "")) for row in got]
    odd = spark.createDataFrame([("&#xD800;&#9999999; &#0;",), (None,)], "t string").select(strip_tags("t")).collect()
    assert [row[0] for row in odd] == ["&#xD800;&#9999999; &#0;", None]


def test_wide_rows_are_split_where_they_are(spark, disk_used):
    rows = spark.range(3000).selectExpr("id", "transform(sequence(1, 200), i -> double(hash(id, i))) as x")
    before = disk_used()
    wide = split_wide_rows(rows, 0.2, ["id"]).select("id", "split", F.size("x")).collect()
    assert disk_used() - before < 3000 * 200
    assert {(r[0], r[1]) for r in wide} == {tuple(r) for r in train_test_split(rows.select("id"), 0.2, ["id"]).collect()}


def test_wide_split_is_exact_with_copies_of_keys(spark):
    for rows in (spark.range(50).selectExpr("id div 20 as id"), spark.range(7).selectExpr("cast(null as long) as id"), spark.range(0)):
        split = [r["split"] for r in split_wide_rows(rows, 0.3, ["id"]).collect()]
        assert len(split) == rows.count() and split.count("test") == math.ceil(len(split) * 3 / 10)
