from __future__ import annotations

from datetime import date

from tests.support import append_input_file, create_df, sorted_tuples
from tidemark.llm.__main__ import main


def test_job_reads_data_dir_and_writes_output(spark, tmp_path):
    captures = create_df(
        spark,
        [("http://a.test/", date(2024, 1, day)) for day in (1, 2)],
        "url string, fetched_at date",
    )
    entry_schema = "list_name string, pattern string, action string, dated_at date, expires_at date"
    append_input_file(tmp_path, "captures", captures.toArrow())
    append_input_file(
        tmp_path,
        "list_entries",
        create_df(
            spark, [("spam", "a.test", "block", date(2024, 1, 2))], entry_schema
        ).toArrow(),
    )
    main(["judged_captures", "--data", str(tmp_path), "--out", str(tmp_path / "out")])
    assert [
        row[2] for row in sorted_tuples(spark.read.parquet(str(tmp_path / "out")))
    ] == ["unlisted", "block"]
