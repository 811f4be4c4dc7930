import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from tallymill import settings
from tallymill.sources.store import Store
from tallymill.sources.tables import table_path
from tallymill.streaming.stream_hourly_usage import stream_hourly_usage
from tests.support.tables import add_file, make_event, write_tables

TIMEOUT_SECONDS = 120


def test_polling_stream_ingests_new_files_until_stopped(spark, tmp_path, output_dir):
    session = spark.newSession()
    session.conf.set(settings.STREAM_POLL_SECONDS, 1)
    data_dir = write_tables(tmp_path / "raw", usage_log=[make_event(1, "01-01")])

    def get_event_count_after_commit(commit_number):
        deadline = time.monotonic() + TIMEOUT_SECONDS
        while (
            Store(session, output_dir).commits < commit_number
            and not stream_future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        return Store(session, output_dir).read("hourly_usage").first().event_count

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(stream_hourly_usage, session, data_dir, output_dir)
        try:
            assert get_event_count_after_commit(1) == 1
            # Files must appear atomically, so stage the file elsewhere and hard-link it into the table.
            staged_file = add_file(
                tmp_path / "drafts",
                "usage_log",
                [make_event(1, "01-01"), make_event(2, "01-01")],
            )
            Path(table_path(data_dir, "usage_log"), "later.parquet").hardlink_to(
                staged_file
            )
            assert get_event_count_after_commit(2) == 2
        finally:
            for query in session.streams.active:
                query.stop()
    assert stream_future.result().count() == 1
