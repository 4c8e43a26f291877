"""Stages, streams and pages at the edges, on invented rows."""

from tabspark.plans import survey
from tabspark.sources import html_tables, stages, storage
from tabspark.streaming import ingest


def test_csv_stage_keeps_empty_strings_and_nulls(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, ' "a", b\n'), (4, '""')]
    df = spark.createDataFrame(rows, "id int, name string")
    stages.write_csv(df, str(tmp_path / "stage"))
    assert sorted(map(tuple, stages.read_csv(spark, str(tmp_path / "stage"), df.schema).collect())) == rows


def test_notes_survive_under_an_address(spark, tmp_path):
    path = f"file://{tmp_path}/note"
    assert storage.read_note(spark, path) is None
    storage.write_note(spark, path, '{"a": 1}')
    storage.write_note(spark, path, '{"a": 2}')
    assert storage.read_note(spark, path) == '{"a": 2}' and storage.is_folder(spark, path)


def test_stream_reads_a_table_of_several_files_by_address(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/survey_responses.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/survey_responses.parquet")
    folder = f"file://{tmp_path}"
    assert ingest.survey_stream_ingest(spark, folder).count() == table.count()
    assert ingest.survey_stream_ingest(spark, folder).count() == table.count()


def test_refresh_empties_a_year_that_is_gone(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/survey_responses.parquet")
    path = f"{tmp_path}/survey_responses.parquet"
    table.write.parquet(path)
    before = survey.survey_year_refresh(spark, str(tmp_path)).count()
    table.where("survey_year <> 2023").write.mode("overwrite").parquet(path)
    after = survey.survey_year_refresh(spark, str(tmp_path))
    assert after.where("Year = 2023").isEmpty()
    assert before - after.count() == table.where("survey_year = 2023").count()


def test_page_parser_hides_what_opens_first_and_reads_all_headers(spark):
    # Invented pages.
    table = "<table><tr><th>A</th></tr><tr><th>B</th></tr><tr><td>1</td><td>2</td></tr></table>"
    pages = [(1, "<script>var x = '<!--';</script>" + table), (2, "<!-- <script> -->" + table)]
    parsed = html_tables.parse_first_table(spark.createDataFrame(pages, "page_id long, html string")).collect()
    assert [(row._reason, row._headers, row._rows) for row in parsed] == [(None, ["A", "B"], [["1", "2"]])] * 2
