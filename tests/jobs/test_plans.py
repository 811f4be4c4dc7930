"""Check physical plans for performance regressions that would not show up in run times on small tables."""

import re

import pytest

from tallymill.catalog import JOBS
from tallymill.operators.distinct import deduplicate_with_counts
from tallymill.sources.tables import read_table
from tests.support.plans import physical_plan


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("approx_response_percentiles", "GreaterThanOrEqual(response_ms,0)"),
        ("account_sessions", "IsNotNull(account_id)"),
        ("lapsed_payers", "EqualTo(status,settled)"),
    ],
)
def test_filters_are_pushed_down_to_parquet_scan(spark, awkward_dir, job, pushed):
    assert pushed in "".join(
        re.findall(r"PushedFilters: .*", physical_plan(JOBS[job](spark, awkward_dir)))
    )


def test_unused_columns_and_nested_fields_are_pruned(spark, awkward_dir):
    read_schemas = "".join(
        re.findall(
            r"ReadSchema: .*", physical_plan(JOBS["usage_cube"](spark, awkward_dir))
        )
    )
    assert "platform" in read_schemas and not re.search(
        "app_version|url|props|flags", read_schemas
    )


def test_cube_expands_visitor_rows_after_last_device_shuffle(spark, awkward_dir):
    shuffles = re.findall(
        r"hashpartitioning\(.*", physical_plan(JOBS["usage_cube"](spark, awkward_dir))
    )
    assert not [
        keys for keys in shuffles if "total_level" in keys and "device_id" in keys
    ]


def test_deduplication_uses_single_shuffle(spark, awkward_dir):
    deduplicated_df = deduplicate_with_counts(
        read_table(spark, awkward_dir, "usage_log"), "event_id", together="account_id"
    )
    assert physical_plan(deduplicated_df).count("hashpartitioning") == 1
