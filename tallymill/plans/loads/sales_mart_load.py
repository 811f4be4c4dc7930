"""Maintain a sales star schema for reporting tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import UNKNOWN, normalized_country_code
from tallymill.functions.dates import day_of, month_of, week_of
from tallymill.operators.as_of import as_of_join
from tallymill.operators.hierarchy import find_roots
from tallymill.operators.lookup import lookup_join
from tallymill.plans.inputs import is_settled, build_plan_entries, with_usd_amount
from tallymill.sources.feeds import new_rows, ingest_feed
from tallymill.sources.incremental import lookup_stored_rows
from tallymill.sources.scratch import short_lived_stages, stage
from tallymill.sources.store import Store, Table
from tallymill.sources.tables import read_table

GUEST_ACCOUNT_KEY = "guest"

DIM_DATE = Table(
    "dim_date",
    "date_key int, paid_day date, week_start date, month_start date, iso_weekday int",
)
DIM_PRODUCT = Table(
    "dim_product", "product_key string, product_title string, group_id bigint"
)
DIM_ACCOUNT_VERSION = Table(
    "dim_account_version",
    """account_key string, account_id bigint, entry_ts timestamp_ntz, change_id bigint, account_state string,
    plan_name string, country string""",
)
FACT_SALES = Table(
    "fact_sales",
    """payment_id bigint, date_key int, product_key string, account_key string, amount_usd decimal(24,2),
    paid_ts timestamp_ntz, account_id bigint, product_id bigint, paid_month date""",
    partition_by="paid_month",
    key="payment_id",
)

SALE_COLUMNS = ["payment_id", "paid_ts", "account_id", "product_id", "amount_usd"]


def sales_mart_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load settled payments into a USD fact table with date, product and account version dimensions.

    Payments and account changes are ingested in batches, each committed together with the dimension
    rows it needs. A late-arriving change rewrites only the facts whose account version changes. Guests,
    accounts with no version yet and products missing from the tree also have dimension rows, so joins
    never drop a fact. Amounts are converted at the exchange rates available at first ingestion.

    Returns each fact with its dimension attributes. ``account_state`` is ``guest``, ``unknown``,
    ``closed`` or ``open``, and ``group_id`` is the product's root ancestor.
    """
    store = Store(spark, output_dir)
    rates = read_table(spark, data_dir, "fx_rates")
    with (
        new_rows(store, data_dir, "product_tree") as new_products,
        new_rows(store, data_dir, "accounts") as accounts,
        new_rows(store, data_dir, "account_changes") as changes,
        new_rows(store, data_dir, "payments") as payments,
        short_lived_stages(),
    ):
        if not new_products.isEmpty():
            _refresh_product_dimension(
                store, read_table(spark, data_dir, "product_tree")
            )
        sales = with_usd_amount(payments.filter(is_settled()), rates).withColumnRenamed(
            "usd", "amount_usd"
        )
        entries = build_plan_entries(accounts, changes, "country")
        feed = sales.select(*SALE_COLUMNS, "received_ts").unionByName(
            entries, allowMissingColumns=True
        )
        ingest_feed(store, feed, ["payment_id", "account_id", "change_id"], load_batch)
    return build_sales_report(store)


def build_sales_report(store: Store) -> DataFrame:
    versions = store.read(DIM_ACCOUNT_VERSION).select(
        "account_key", "account_state", "plan_name", "country"
    )
    facts = store.read(FACT_SALES)
    for dimension in (store.read(DIM_DATE), store.read(DIM_PRODUCT), versions):
        facts = lookup_join(facts, dimension, dimension.columns[0], "inner")
    account_columns = "account_id", "account_state", "plan_name", "country"
    return facts.select(
        "payment_id",
        "paid_day",
        *account_columns,
        "product_id",
        "product_title",
        "group_id",
        "amount_usd",
    )


def load_batch(store: Store, batch: DataFrame) -> None:
    """Append a batch's dimension rows, then upsert its new sales and any facts whose account version changed."""
    sales = batch.filter("payment_id IS NOT NULL").select(SALE_COLUMNS)
    entries = batch.filter("payment_id IS NULL")
    stored_versions = lookup_stored_rows(
        store, DIM_ACCOUNT_VERSION, _build_account_versions(entries), "account_key"
    )
    _append_new_members(
        store, DIM_ACCOUNT_VERSION, _build_account_versions(entries), stored_versions
    )
    _append_new_members(
        store,
        DIM_PRODUCT,
        sales.select(_product_key().alias("product_key")),
        store.read(DIM_PRODUCT),
    )
    day = day_of("paid_ts")
    calendar = sales.select(
        _date_key(), day, week_of(day), month_of(day), F.weekday(day) + 1
    )
    _append_new_members(
        store,
        DIM_DATE,
        calendar.toDF(*DIM_DATE.file_schema.names),
        store.read(DIM_DATE),
    )

    if not store.folders(FACT_SALES):
        store.upsert(
            FACT_SALES, _resolve_dimension_keys(sales, store.read(DIM_ACCOUNT_VERSION))
        )
        return
    sale_months = F.collect_set(month_of("paid_ts")).cast("array<string>")
    months, since_month = batch.agg(
        sale_months, F.min(month_of("entry_ts")).cast("string")
    ).first()
    stored_facts = store.read(
        FACT_SALES,
        [
            *months,
            *(
                month
                for month in store.folders(FACT_SALES)
                if since_month and month >= since_month
            ),
        ],
    )
    changed_accounts = entries.groupBy("account_id").agg(
        F.min("entry_ts").alias("since_ts")
    )
    affected_facts = lookup_join(
        stored_facts, changed_accounts, "account_id", "inner"
    ).filter(F.col("paid_ts") >= F.col("since_ts"))
    new_sales = (
        sales.distinct()
        .join(stored_facts, "payment_id", "left_anti")
        .withColumn("stored_key", F.lit(None))
    )
    candidates = stage(
        affected_facts.select(
            *SALE_COLUMNS, F.col("account_key").alias("stored_key")
        ).unionByName(new_sales)
    )
    resolved_facts = _resolve_dimension_keys(
        candidates,
        lookup_stored_rows(store, DIM_ACCOUNT_VERSION, candidates, "account_id"),
    )
    store.upsert(
        FACT_SALES,
        resolved_facts.filter(~F.col("account_key").eqNullSafe(F.col("stored_key"))),
    )


def _resolve_dimension_keys(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Return one row per sale with its dimension keys."""
    entries = versions.select("account_id", "entry_ts", "change_id", "account_key")
    sales_with_version = as_of_join(
        sales,
        entries,
        "account_id",
        ("paid_ts", "payment_id"),
        ("entry_ts", "change_id"),
    )
    account_key = F.coalesce(
        "account_key",
        F.when(F.col("account_id").isNull(), GUEST_ACCOUNT_KEY).otherwise(UNKNOWN),
    )
    keys = {
        "account_key": account_key,
        "date_key": _date_key(),
        "product_key": _product_key(),
    }
    return sales_with_version.withColumns(keys | {"paid_month": month_of("paid_ts")})


def _build_account_versions(entries: DataFrame) -> DataFrame:
    """Convert plan entries to account versions and add the guest and unknown placeholder members."""
    key = F.concat_ws(
        "@", F.col("account_id").cast("string"), F.col("change_id").cast("string")
    )
    state = F.when(F.col("closed"), "closed").otherwise("open")
    versions = entries.withColumns(
        {
            "account_key": key,
            "account_state": state,
            "country": normalized_country_code(),
        }
    )
    placeholder_states = entries.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([GUEST_ACCOUNT_KEY, UNKNOWN])).alias("state")
    )
    placeholders = placeholder_states.selectExpr(
        "state AS account_key", "state AS account_state"
    )
    return versions.select(DIM_ACCOUNT_VERSION.file_schema.names).unionByName(
        placeholders, allowMissingColumns=True
    )


def _refresh_product_dimension(store: Store, tree: DataFrame) -> None:
    """Overwrite product attributes. Products removed from the tree keep a key-only row so their facts still join."""
    roots = tree.filter(F.col("parent_id").isNull()).select(
        F.col("node_id").alias("root")
    )
    groups = lookup_join(
        find_roots(tree, "node_id", "parent_id"), roots, "root", "left_semi"
    )
    products = tree.join(groups, "node_id", "left").select(
        F.col("node_id").cast("string"), "title", "root"
    )
    products = products.toDF(*DIM_PRODUCT.file_schema.names)
    store.replace(
        DIM_PRODUCT,
        products.join(
            store.read(DIM_PRODUCT).select("product_key"), "product_key", "full"
        ),
    )


def _append_new_members(
    store: Store, dimension: Table, members: DataFrame, stored_members: DataFrame
) -> None:
    """Append the members whose key (the first column) is not already in ``stored_members``."""
    new_members = members.distinct().join(
        stored_members, stored_members.columns[0], "left_anti"
    )
    store.append(
        dimension,
        stored_members.limit(0).unionByName(new_members, allowMissingColumns=True),
    )


def _date_key() -> Column:
    return F.year("paid_ts") * 10_000 + F.month("paid_ts") * 100 + F.day("paid_ts")


def _product_key() -> Column:
    return F.coalesce(F.col("product_id").cast("string"), F.lit(UNKNOWN))
