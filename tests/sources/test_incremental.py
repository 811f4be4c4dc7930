from tallymill.sources.incremental import append_new_rows
from tallymill.sources.store import Store, Table
from tests.support.compare import collect_sorted_rows

SEEN = Table("seen", "id bigint, week int", partition_by="week")


def test_append_deduplicates_rows_and_compacts_fragmented_partitions(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr("tallymill.sources.store.MAX_FOLDERS_PER_PARTITION", 2)
    store = Store(spark, output_dir)
    for ids, new_ids in (
        ([1, 1, 2], [1, 2]),
        ([2, 3], [3]),
        ([1, 4, 4], [4]),
        ([], []),
    ):
        batch_df = spark.createDataFrame([(n, 0) for n in ids], SEEN.schema)
        assert collect_sorted_rows(
            append_new_rows(store, SEEN, batch_df, ["id"], ranges=["id"]).rows
        ) == [(n, 0) for n in new_ids]
    assert collect_sorted_rows(store.read(SEEN)) == [(n, 0) for n in (1, 2, 3, 4)]
    assert len(store.used_folders("seen")) == 1
