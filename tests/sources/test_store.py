from pathlib import Path

import pytest

from tallymill.sources.store import Store, Table, publish
from tests.support.compare import collect_sorted_rows

NOTES = Table("notes", "text string, day int", partition_by="day")


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), NOTES.schema)


@pytest.fixture
def store(spark, output_dir, notes):
    """Return a store with two daily partitions written in a single commit."""
    store = Store(spark, output_dir)
    store.replace(NOTES, notes(("a", 1), ("b", 2)))
    store.commit()
    return store


def read_committed_rows(store):
    return collect_sorted_rows(Store(store.spark, store.root).read("notes"))


def test_writes_are_not_visible_to_readers_until_commit(store, notes):
    store.replace(NOTES, notes(("c", 3)))
    store.notes["taken"] = "yes"
    assert read_committed_rows(store) == [("a", 1), ("b", 2)]
    assert Store(store.spark, store.root).notes == {}
    store.commit()
    assert read_committed_rows(store) == [("c", 3)]
    assert Store(store.spark, store.root).notes == {"taken": "yes"}


def test_replace_clears_listed_partition_without_new_rows_and_preserves_others(
    store, notes
):
    store.replace(NOTES, notes(("c", 3)), partitions=["2"])
    store.append(NOTES, notes(("d", 1)))
    store.commit()
    assert read_committed_rows(store) == [("a", 1), ("c", 3), ("d", 1)]
    assert collect_sorted_rows(store.read(NOTES, ["1", "9"])) == [("a", 1), ("d", 1)]


def test_conflicting_commit_fails_and_leaves_table_unchanged(store, notes):
    concurrent_store = Store(store.spark, store.root)
    concurrent_store.replace(NOTES, notes(("rival", 1)))
    store.commit()
    with pytest.raises(FileExistsError):
        concurrent_store.commit()
    assert read_committed_rows(store) == [("a", 1), ("b", 2)]


def test_replaced_dirs_remain_on_disk_and_are_listed_as_unused(store, notes):
    day1_dir, day2_dir = store.used_folders("notes")
    store.replace(NOTES, notes(("c", 2)), partitions=["2"])
    store.commit()
    assert store.unused_folders("notes") == [day2_dir]
    assert day1_dir in store.used_folders("notes") and Path(day2_dir).is_dir()


def test_publish_splits_only_large_partitions_into_multiple_files(spark, output_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    df = session.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 1000 = 0, 1, 2) AS day"
    )
    files = publish(df, output_dir, "ids", partition_by="day").inputFiles()
    assert (
        sum("day=1" in file for file in files)
        == 1
        < sum("day=2" in file for file in files)
    )


def test_compaction_skips_large_dirs(spark, store, notes, monkeypatch):
    monkeypatch.setattr("tallymill.sources.store.MAX_FOLDERS_PER_PARTITION", 5)
    store.append(
        NOTES, spark.range(5_000).selectExpr("sha(string(id)) AS text", "1 AS day")
    )
    _, large_dir, _ = store.used_folders("notes")
    for i in range(8):
        store.append(NOTES, notes((str(i), 1)))
    assert (
        large_dir in store.used_folders("notes") and len(store.folders(NOTES)["1"]) <= 5
    )
    assert store.read(NOTES).count() == 2 + 5_000 + 8


@pytest.mark.parametrize("first_rows", [3, 5_000])
def test_upserts_match_reference_dict_across_rewrites_and_compaction(
    spark, output_dir, monkeypatch, first_rows
):
    monkeypatch.setattr("tallymill.sources.store.MAX_FOLDERS_PER_PARTITION", 4)
    table = Table("values", "id bigint, step int", key="id")
    store = Store(spark, output_dir)
    expected = dict.fromkeys(range(first_rows), 0)
    store.upsert(
        table, spark.range(first_rows, numPartitions=1).selectExpr("id", "0 AS step")
    )
    for step, (upserted_id, deleted_id) in enumerate(
        [(0, 1), (1, 2), (0, -5), (-1, 0), (2, -1), (-2, 2)], 1
    ):
        changes_df = spark.sql(
            f"VALUES ({upserted_id}L, {step}, false), ({deleted_id}L, NULL, true) AS t(id, step, withdrawn)"
        )
        store.upsert(table, changes_df.coalesce(1))
        expected = {
            key: value
            for key, value in (expected | {upserted_id: step}).items()
            if key != deleted_id
        }
        assert sorted(store.read(table).collect()) == sorted(expected.items())
        assert len(store.used_folders("values")) <= 4
