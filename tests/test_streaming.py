"""Streaming ingestion: the stored result of a stream equals the batch stage,
reruns add nothing, and files arriving between runs are picked up once."""

from __future__ import annotations

import os
import shutil
import tempfile

from tabspark.plans import pay, survey
from tabspark.streaming import ingest


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_survey_stream_equals_batch_and_reruns_add_nothing(spark, small_dir):
    batch = survey.build_survey_merge(spark, small_dir)
    first = ingest.survey_stream_ingest(spark, small_dir)
    assert _rows(first) == _rows(batch)
    again = ingest.survey_stream_ingest(spark, small_dir)
    assert again.count() == batch.count()


def test_pay_stream_equals_batch_with_quarantine(spark, small_dir):
    rows = ingest.pay_pages_stream(spark, small_dir)
    want_rows, want_bad = pay.extract_rows(pay._pages(spark, small_dir))
    assert _rows(rows.select(*pay.PAY_COLUMNS)) == _rows(pay.type_pay_rows(want_rows).select(*pay.PAY_COLUMNS))
    assert _rows(ingest.pay_stream_rejects(spark, small_dir)) == _rows(want_bad)


def test_survey_stream_picks_up_arrivals_once(spark, small_dir):
    # The input table arrives as four files: two before the first run and
    # two before the second.
    src = spark.read.parquet(os.path.join(small_dir, "survey_responses.parquet"))
    parts = src.randomSplit([1.0, 1.0, 1.0, 1.0], seed=7)
    folder = tempfile.mkdtemp(prefix="tabspark-arrivals-")
    table = os.path.join(folder, "survey_responses.parquet")
    staging = os.path.join(folder, "staging")
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(staging, str(i)))

    def arrive(i):
        os.makedirs(table, exist_ok=True)
        f = [n for n in os.listdir(os.path.join(staging, str(i))) if n.endswith(".parquet")][0]
        shutil.copyfile(os.path.join(staging, str(i), f), os.path.join(table, f"part-{i}.parquet"))

    arrive(0)
    arrive(1)
    first = ingest.survey_stream_ingest(spark, folder).count()
    assert first == parts[0].count() + parts[1].count()
    arrive(2)
    arrive(3)
    total = ingest.survey_stream_ingest(spark, folder)
    assert _rows(total) == _rows(survey.harmonise(spark.read.parquet(table)))
