"""A job's output store: plain Parquet tables with atomic multi-table commits.

Every write goes to a new folder, ``<table>/version=<id>/[<partition column>=<value>/]``. A small
commit manifest then lists the folders that make up each table, and readers use the latest commit.
A job that fails midway therefore leaves the previous snapshot intact, and nothing is ever
overwritten or deleted. A store supports a single writer and any number of concurrent readers.
"""

import json
import logging
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.operators.lookup import lookup_join, measure_broadcast_bytes
from tallymill.sources.files import SharedPath
from tallymill.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

UNPARTITIONED = ""

MAX_FOLDERS_PER_PARTITION = 64

# Compact a folder only into one at least this many times its size, to limit write amplification.
MIN_GROWTH_BY_GATHERING = 4


@dataclass(frozen=True)
class Table:
    """A stored table's definition. The partition column holds dates or integers and is never null.

    ``rebalance`` shuffles each write to produce a few large files per partition. It is unnecessary
    when the input is already clustered by partition, or when a write affects only a few partitions.

    A table with a ``key`` (comma-separated, non-null columns) supports upserts. Its files have two extra
    columns: reads return each key's rows with the highest ``revision``, excluding ``withdrawn`` tombstones.
    """

    name: str
    schema: str
    partition_by: str | None = None
    rebalance: bool = True
    key: str | None = None

    @property
    def layout(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    @property
    def file_schema(self) -> StructType:
        return StructType.fromDDL(
            f"{self.schema}, revision bigint, withdrawn boolean"
            if self.key
            else self.schema
        )


class WriteResult(NamedTuple):
    """The result of a write: its rows, read back from the files, and their partition values."""

    rows: DataFrame
    partitions: list[str]


class Store:
    """A snapshot of the tables at the latest commit, plus this instance's subsequent writes.

    If ``root`` is omitted, the store uses a new folder under ``spark.checkpoint.dir``. ``notes`` is
    metadata saved with each commit; jobs use it to track which input they have processed.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "output")
        latest_commit = self._path("_commits").last_name("*.json")
        manifest = (
            json.loads(self._path(f"_commits/{latest_commit}").read_text())
            if latest_commit
            else {}
        )
        self.commits: int = manifest.get("commits", 0)
        self.notes: dict[str, str] = manifest.get("notes", {})
        self.tables = {
            entry["name"]: Table(**entry) for entry in manifest.get("tables", [])
        }
        self._folders: dict[str, dict[str, list[str]]] = manifest.get("folders", {})
        self._revisions: int = manifest.get("revisions", 0)

    def folders(self, table: Table) -> dict[str, list[str]]:
        """Return the data folders for each partition value, relative to ``<root>/<table>``."""
        return self._folders.get(table.name, {})

    def read(
        self, table: Table | str, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a table's current rows. If ``partitions`` is given, the others are pruned before file listing."""
        table = self.tables[table] if isinstance(table, str) else table
        partition_folders = self.folders(table)
        selected = [
            partition_folders.get(partition, [])
            for partition in (
                partition_folders if partitions is None else sorted(set(partitions))
            )
        ]
        df = self._load(table, [folder for folders in selected for folder in folders])
        if not table.key:
            return df
        if delta_folders := [folder for folders in selected for folder in folders[1:]]:
            key_columns = [*map(str.strip, table.key.split(",")), *table.layout]
            revisions = self._load(table, delta_folders).select(
                *key_columns, "revision"
            )
            latest_revisions = revisions.groupBy(key_columns).agg(
                F.max("revision").alias("_newest")
            )
            is_current = F.col("_newest").isNull() | (
                F.col("revision") == F.col("_newest")
            )
            df = (
                lookup_join(
                    df,
                    latest_revisions,
                    key_columns,
                    known_bytes=measure_broadcast_bytes(revisions),
                )
                .filter(is_current)
                .select(df.columns)
            )
        return df.filter(~F.col("withdrawn")).drop("revision", "withdrawn")

    def append(self, table: Table, df: DataFrame) -> WriteResult:
        """Append ``df``, first compacting any buildup of small folders to keep file listings short."""
        self._gather_small_folders(table)
        return self.replace(table, df, partitions=[])

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert ``df``, superseding all stored rows with the same keys. Rows marked ``withdrawn`` are tombstones.

        Only these rows are written (merge-on-read). A partition is compacted once its deltas are larger than its base.
        """
        partitions_to_compact = [
            partition
            for partition, folders in self.folders(table).items()
            if self._is_outgrown(table, folders)
        ]
        if partitions_to_compact:
            self.replace(
                table, self.read(table, partitions_to_compact), partitions_to_compact
            )
        self.append(table, df)

    def replace(
        self, table: Table, df: DataFrame, partitions: Iterable[str] | None = None
    ) -> WriteResult:
        """Replace the whole table, or only the given partitions, with ``df``."""
        if table.key:
            self._revisions += 1
            is_tombstone = (
                F.col("withdrawn") if "withdrawn" in df.columns else F.lit(False)
            )
            df = df.withColumns(
                {"revision": F.lit(self._revisions), "withdrawn": is_tombstone}
            )
        new_folders = self._write(table, df)
        partition_folders = self.folders(table)
        replaced_partitions = set(
            partition_folders if partitions is None else partitions
        )
        folders = {
            partition: existing
            for partition, existing in partition_folders.items()
            if partition not in replaced_partitions
        }
        for partition, folder in new_folders.items():
            folders[partition] = [*folders.get(partition, []), folder]
        logger.info(
            "%s: wrote %s, partitions: %d", self.root, table.name, len(new_folders)
        )
        self.tables[table.name] = table
        self._folders[table.name] = folders
        return WriteResult(
            self._load(table, list(new_folders.values())), list(new_folders)
        )

    def commit(self) -> None:
        """Atomically publish all writes and notes. No lock is taken, so a concurrent writer may go undetected."""
        manifest = {
            "commits": self.commits + 1,
            "revisions": self._revisions,
            "notes": self.notes,
            "tables": [asdict(table) for table in self.tables.values()],
            "folders": self._folders,
        }
        self._path(f"_commits/{manifest['commits']:012d}.json").create(
            json.dumps(manifest, indent=1)
        )
        self.commits += 1
        logger.info("%s: commit %d", self.root, self.commits)

    def used_folders(self, table_name: str) -> list[str]:
        """Return a table's current data folders, for external readers."""
        partition_folders = self.folders(self.tables[table_name])
        return [
            f"{self.root}/{table_name}/{folder}"
            for partition in sorted(partition_folders)
            for folder in partition_folders[partition]
        ]

    def unused_folders(self, table_name: str) -> list[str]:
        """Return a table's folders that were replaced or never committed, for cleanup by a retention policy."""
        all_folders = {
            f"{self.root}/{table_name}/{folder}"
            for version in self._path(table_name).names("version=*")
            for folder in self._partition_folders(
                self.tables[table_name], version
            ).values()
        }
        return sorted(all_folders - set(self.used_folders(table_name)))

    def _is_outgrown(self, table: Table, folders: list[str]) -> bool:
        base_folder, *delta_folders = folders
        return bool(delta_folders) and sum(
            self._bytes(table, folder) for folder in delta_folders
        ) > self._bytes(table, base_folder)

    def _gather_small_folders(self, table: Table) -> None:
        partition_folders = self.folders(table)
        small_folders = set()
        for folders in partition_folders.values():
            if len(folders) >= MAX_FOLDERS_PER_PARTITION:
                # Skip the first folder of a keyed table: it is the base that upserts apply to.
                folders_by_size = sorted(
                    (self._bytes(table, folder), folder)
                    for folder in folders[1 if table.key else 0 :]
                )
                while len(
                    folders_by_size
                ) > 2 and MIN_GROWTH_BY_GATHERING * folders_by_size[-1][0] > sum(
                    size for size, _ in folders_by_size
                ):
                    folders_by_size.pop()
                small_folders.update(folder for _, folder in folders_by_size)
        if small_folders:
            for partition, compacted_folder in self._write(
                table, self._load(table, sorted(small_folders))
            ).items():
                partition_folders[partition] = [
                    *(
                        folder
                        for folder in partition_folders[partition]
                        if folder not in small_folders
                    ),
                    compacted_folder,
                ]

    def _write(self, table: Table, df: DataFrame) -> dict[str, str]:
        version = f"version=v{self.commits + 1}-{uuid.uuid4().hex[:12]}"
        df = df.to(table.file_schema)
        if table.layout and table.rebalance:
            # Unlike repartition, rebalance still splits a skewed partition across many tasks.
            df = df.hint("rebalance", *table.layout)
        df.write.partitionBy(*table.layout).parquet(
            f"{self.root}/{table.name}/{version}"
        )
        return self._partition_folders(table, version)

    def _partition_folders(self, table: Table, version: str) -> dict[str, str]:
        if not table.partition_by:
            return {UNPARTITIONED: version}
        names = self._path(f"{table.name}/{version}").names(f"{table.partition_by}=*")
        return {name.partition("=")[2]: f"{version}/{name}" for name in names}

    def _load(self, table: Table, folders: list[str]) -> DataFrame:
        schema = table.file_schema
        if not folders:
            # limit(0) on a non-empty relation tells the optimizer the table is empty, so it can eliminate joins with it.
            return (
                self.spark.range(1)
                .select(F.lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        base_path = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def _bytes(self, table: Table, folder: str) -> int:
        return self._path(f"{table.name}/{folder}").size()

    def _path(self, relative_path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/{relative_path}")


def publish(
    df: DataFrame, output_dir: str | None, table_name: str, **table_options: str
) -> DataFrame:
    """Atomically replace the table ``table_name`` with ``df`` and return the stored rows."""
    store = Store(df.sparkSession, output_dir)
    result = store.replace(Table(table_name, get_schema_ddl(df), **table_options), df)
    store.commit()
    return result.rows


def get_schema_ddl(df: DataFrame) -> str:
    """Return the schema of ``df`` as a DDL string for a :class:`Table`."""
    return ", ".join(f"`{column}` {sql_type}" for column, sql_type in df.dtypes)
