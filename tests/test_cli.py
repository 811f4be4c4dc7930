import pytest

from tallymill.catalog import JOBS
from tallymill.cli import main
from tallymill.sources.store import Store


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    assert all(f"  {name}" in listing for name in JOBS)
    assert "lapsed_payers [quiet_days=30]" in listing


def test_describe_prints_job_rules(capsys):
    assert main(["describe", "account_sessions"]) == 0
    assert "30 minutes" in capsys.readouterr().out


def test_run_applies_options_and_writes_readable_output(
    spark, awkward_dir, output_dir, capsys
):
    job_name = "top_pages_by_country"
    job_dir = f"{output_dir}/top_pages_by_country"
    assert (
        main(
            [
                "run",
                job_name,
                "--input",
                awkward_dir,
                "--output",
                output_dir,
                "--option",
                "top=2",
            ]
        )
        == 0
    )
    assert {
        row.page_rank for row in Store(spark, job_dir).read(job_name).collect()
    } == {1, 2, 3}

    assert main(["show", job_dir]) == 0
    assert "country_share" in capsys.readouterr().out
    assert main(["folders", job_dir]) == 0
    assert (
        "country_share" in spark.read.parquet(*capsys.readouterr().out.split()).columns
    )


def test_stateful_job_writes_tables_to_its_own_directory(
    spark, awkward_dir, output_dir
):
    assert (
        main(["run", "usage_log_load", "--input", awkward_dir, "--output", output_dir])
        == 0
    )
    assert list(Store(spark, f"{output_dir}/usage_log_load").tables) == [
        "events",
        "quarantined_events",
        "taken_files",
    ]


def test_check_fails_on_rule_violation_but_writes_report(
    spark, awkward_dir, output_dir, capsys
):
    check_args = ["check", "--input", awkward_dir, "--output", output_dir]
    assert main(check_args) == 1
    assert "log_repeat fails for" in capsys.readouterr().err
    assert (
        Store(spark, f"{output_dir}/data_quality_report").read("data_quality").count()
        == 12
    )
    assert main([*check_args, "--option", "tolerated_percent=100"]) == 0


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ([], "no input at"),
        (["--option", "days=3"], "has no option days"),
        (["--option", "quiet_days=x"], "'x'"),
    ],
)
@pytest.mark.usefixtures("spark")
def test_run_reports_missing_input_or_invalid_option(
    tmp_path, output_dir, capsys, options, message
):
    assert (
        main(
            [
                "run",
                "lapsed_payers",
                "--input",
                str(tmp_path),
                "--output",
                output_dir,
                *options,
            ]
        )
        == 1
    )
    assert message in capsys.readouterr().err
