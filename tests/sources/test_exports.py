from pathlib import Path

import pytest

from tallymill.sources.exports import export_csv
from tests.support.compare import assert_same_rows, collect_sorted_rows


def test_export_round_trips_edge_case_strings(spark, output_dir):
    values = [
        None,
        "",
        " padded ",
        'a,"b"',
        "back\\",
        "two\r\nlines",
        "NA",
        "\U0001f600",
    ]
    rows = [(value, value, 1) for value in values]
    df = spark.createDataFrame(rows, "first string, last string, day int")
    assert_same_rows(
        collect_sorted_rows(export_csv(df, output_dir, "notes", partition_by="day")),
        rows,
    )


def test_rejects_single_column_export_that_could_drop_null_rows(spark, output_dir):
    with pytest.raises(ValueError, match="two columns"):
        export_csv(
            spark.createDataFrame([(None, 1)], "text string, day int"),
            output_dir,
            "notes",
            partition_by="day",
        )


def test_smaller_rerun_removes_stale_rows_and_preserves_unrelated_files(
    spark, output_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unrelated_file = Path(output_dir, "numbers", "_read-me.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("kept")
    for row_count in (100, 2, 0):
        exported_rows = collect_sorted_rows(
            export_csv(
                session.range(row_count).selectExpr("string(id)", "'x' AS x"),
                output_dir,
                "numbers",
            )
        )
        assert (
            len(exported_rows) == row_count
            and collect_sorted_rows(
                spark.read.csv(f"{output_dir}/numbers", header=True)
            )
            == exported_rows
        )
    assert unrelated_file.read_text() == "kept" and [
        path.name for path in Path(output_dir).iterdir()
    ] == ["numbers"]
