"""Load the payment provider's CSV lines into a typed table and a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import empty_to_null
from tallymill.functions.columns import all_not_null, pushdown_barrier
from tallymill.functions.dates import month_of
from tallymill.functions.parsing import split_csv_fields, is_csv_record, unquote
from tallymill.sources.feeds import new_rows
from tallymill.sources.incremental import append_new_rows
from tallymill.sources.scratch import stage
from tallymill.sources.store import Store, Table
from tallymill.sources.tables import read_table

# The provider's fields in file order, each with its validation regex and target SQL type.
AMOUNT_FORMAT = (r"-?[0-9]{1,10}\.[0-9]{2}", "decimal(12,2)")
REQUIRED_FIELDS = {
    "provider_ref": (r"(?s).+", "string"),
    "settled_on": (r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date"),
    "currency": (r"[A-Z]{3}", "string"),
    "gross": AMOUNT_FORMAT,
    "fee": AMOUNT_FORMAT,
}
FIELDS = [*REQUIRED_FIELDS, "memo"]

SETTLEMENTS = Table(
    "settlements",
    """line_id bigint, file_name string, provider_ref string, settled_on date, currency string,
    gross decimal(12,2), fee decimal(12,2), memo string, settled_month date""",
    partition_by="settled_month",
)
RAW_LINE_SCHEMA = "line_id bigint, file_name string, line string, verdict string"
QUARANTINE = Table("quarantined_lines", RAW_LINE_SCHEMA)
SKIPPED_LINES = Table("headers_and_blanks", RAW_LINE_SCHEMA)


def settlement_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse settlement lines, store valid ones partitioned by month and quarantine invalid ones.

    Each run parses only the lines delivered since the previous run. Lines are keyed by ``line_id``, so
    reloading a file is idempotent. Returns every stored line's ``verdict`` and, if that is ``ok``, its
    typed fields.
    """
    store = Store(spark, output_dir)
    with new_rows(store, data_dir, "settlement_lines") as lines:
        load_lines(store, lines)
    valid_lines = store.read(SETTLEMENTS).withColumn("verdict", F.lit("ok"))
    excluded_lines = store.read(QUARANTINE).union(store.read(SKIPPED_LINES))
    return valid_lines.unionByName(excluded_lines, allowMissingColumns=True).select(
        "line_id", "verdict", *FIELDS
    )


def load_lines(store: Store, lines: DataFrame) -> None:
    """Route each new line to exactly one of the settlements, quarantine and skipped-lines tables."""
    parsed = stage(parse_settlement_lines(lines))
    verdict = F.col("verdict")
    rows_by_table = {
        SETTLEMENTS: parsed.filter(verdict == "ok")
        .drop("line")
        .withColumn("settled_month", month_of("settled_on")),
        QUARANTINE: parsed.filter(verdict.isin("malformed", "bad_value")).drop(*FIELDS),
        SKIPPED_LINES: parsed.filter(verdict.isin("header", "blank")).drop(*FIELDS),
    }
    if not parsed.isEmpty():
        for table, rows in rows_by_table.items():
            append_new_rows(store, table, rows, ["line_id"], ranges=["line_id"])


def read_provider_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed fields of valid lines, deduplicated by line text across all files."""
    lines = parse_settlement_lines(
        read_table(spark, data_dir, "settlement_lines").select("line").distinct()
    )
    return lines.filter(F.col("verdict") == "ok").select(*FIELDS)


def parse_settlement_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into a ``verdict`` and typed fields, which are null unless the verdict is ``ok``.

    The verdicts are ``blank``, ``header``, ``malformed`` (invalid quoting or not six fields),
    ``bad_value`` and ``ok``. Lines are parsed independently, so an invalid line cannot corrupt the next.
    """
    line, fields = F.col("line"), F.col("_fields")
    split_lines = lines.withColumn("_fields", pushdown_barrier(split_csv_fields(line)))
    unquoted = split_lines.withColumns(
        {name: unquote(F.get(fields, index)) for index, name in enumerate(FIELDS)}
    )
    typed = unquoted.withColumns(
        {
            name: F.when(
                F.col(name).rlike(rf"\A{pattern}\z"), F.col(name).try_cast(sql_type)
            )
            for name, (pattern, sql_type) in REQUIRED_FIELDS.items()
        }
    )
    verdict = (
        F.when(F.trim(line) == "", "blank")
        .when(line.startswith("provider_ref,"), "header")
        .when(~is_csv_record(line, fields, len(FIELDS)), "malformed")
        .when(~all_not_null(*REQUIRED_FIELDS), "bad_value")
        .otherwise("ok")
    )
    classified = typed.withColumn("verdict", pushdown_barrier(verdict)).withColumn(
        "memo", empty_to_null(F.col("memo"))
    )
    output_fields = [
        F.when(F.col("verdict") == "ok", F.col(name)).alias(name) for name in FIELDS
    ]
    return classified.select(*lines.columns, "verdict", *output_fields)
