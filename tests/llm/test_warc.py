import base64
import gzip
import hashlib
import re
from collections import Counter
from pathlib import Path

import pytest

from tallymill.llm.queries import archived_pages
from tallymill.llm.warc import (
    coalesce_read_ranges,
    parse_record,
    read_index,
    read_records,
    write_archives,
)
from tests.llm.support import make_df, prose, read_table_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_edge_case_pages_round_trip_as_response_and_revisit_records(
    any_spark, tmp_path
):
    # The URL and page body that imitate WARC headers are synthetic test data.
    injection_payload = "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    pages = [
        (5, "http://a/", injection_payload),
        (-2, "http://b/\r\nPage-ID: 9", injection_payload),
        (0, None, None),
        (7, "", ""),
    ]
    pages += [
        (8, "http://c/", prose(0, 300_000)),
        (9, "u", "twice"),
        (9, "u", "twice"),
        (None, "v", "twice"),
    ]
    output_dir = f"{tmp_path}/a folder 100%"
    index_df = write_archives(
        make_df(any_spark, f"{PAGE_SCHEMA}, payload int, content int", pages),
        output_dir,
    )
    records = read_records(index_df, output_dir).collect()

    refers_to = {5: -2, 7: 0, None: 9}
    assert Counter(
        (r.page_id, r.refers_to, r.payload_bytes, r.payload_digest, r.payload)
        for r in records
    ) == Counter(
        (
            page_id,
            refers_to.get(page_id),
            len(payload),
            digest(html),
            None if page_id in refers_to else payload,
        )
        for page_id, _, html in pages
        for payload in [(html or "").encode()]
    )
    assert all(
        (row.record_type == "revisit") == (row.page_id in refers_to) for row in records
    )
    assert {row.url for row in records if row.page_id in (-2, 0)} == {
        "http://b/%0D%0APage-ID:%209",
        "about:blank",
    }


def test_writes_standard_warc_files_and_reads_only_selected_records(spark, output_dir):
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(n, f"http://a/{n}", prose(n % 50, n % 50)) for n in range(100)],
    )
    write_archives(
        pages_df.coalesce(1), output_dir, min_revisit_bytes=100, archive_bytes=10_000
    )
    files = list(Path(output_dir, "archives").iterdir())
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files).decode()
    record_ids, referenced_ids = (
        re.findall(f"WARC-{name}: (<.*>)", content)
        for name in ("Record-ID", "Refers-To")
    )
    assert (
        len(files) > 2 and content.count("WARC/1.1\r\n") == len(set(record_ids)) == 100
    )
    assert set(referenced_ids) < set(record_ids) and len(referenced_ids) == sum(
        len(prose(n, n)) >= 100 for n in range(50)
    )

    Path(output_dir, "archives", "left-by-a-lost-task.warc.gz").write_bytes(b"cut off")
    selected_df = read_index(spark, output_dir).filter("url LIKE 'http://a/4_'")
    actual = {
        row.page_id: row.payload.decode()
        for row in read_records(selected_df, output_dir, max_gap_bytes=0).collect()
    }
    assert actual == {n: prose(n, n) for n in range(40, 50)}


def test_coalesces_nearby_read_ranges():
    byte_ranges = [{"offset": offset, "length": 10} for offset in (0, 0, 10, 25, 41)]
    assert [
        (start, end, len(entries))
        for start, end, entries in coalesce_read_ranges(byte_ranges, 5)
    ] == [(0, 35, 4), (41, 51, 1)]


def test_rejects_corrupted_payload(spark, output_dir):
    write_archives(make_df(spark, PAGE_SCHEMA, [(1, "u", "sound")]), output_dir)
    [file] = Path(output_dir, "archives").iterdir()
    with pytest.raises(ValueError, match="damaged"):
        # Simulate corruption by altering the payload.
        parse_record(
            gzip.compress(
                gzip.decompress(file.read_bytes()).replace(b"sound", b"wrong")
            )
        )


def test_empty_input_returns_no_records(spark, output_dir):
    assert (
        read_records(
            write_archives(make_df(spark, PAGE_SCHEMA, []), output_dir), output_dir
        ).collect()
        == []
    )


def test_all_sample_pages_round_trip(spark, sample_dir):
    actual = {
        row.page_id: row.payload_digest
        for row in archived_pages(spark, sample_dir).collect()
    }
    assert actual == {
        row["page_id"]: digest(row["html"])
        for row in read_table_rows(sample_dir, "pages")
    }
