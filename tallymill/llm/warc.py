"""Write pages to indexed WARC 1.1 archives, and read selected records back by byte range.

Each record is a separate gzip member, so it can be read directly from its offset. The index is a
Parquet table and serves as the archives' only manifest. Every task attempt writes uniquely named
files and Spark commits the index rows of only one attempt, so orphaned files are never read.
"""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import settings
from tallymill.llm.tables import quoted_column, valid_utf8_column
from tallymill.llm.tasks import ColumnBatch, map_batches, iter_rows, rows_to_batches
from tallymill.operators.lookup import lookup_join
from tallymill.sources.files import SharedPath
from tallymill.sources.scratch import stage

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
BLANK_LINE = b"\r\n\r\n"

GZIP_FORMAT, GZIP_LEVEL = 16 + zlib.MAX_WBITS, 3

STRIPE_BYTES = 8 * 1024 * 1024

INDEX_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_digest string, "
    "archive string, offset bigint, length bigint"
)
RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    base_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1_000_000_000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory, and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written
    as a response and the others as revisits of it. Archives roll over on reaching ``archive_bytes``.
    The directory must be accessible to PyArrow on the executors, for example on HDFS, S3 or a mount.

    A null html is an empty payload, and a null url becomes ``about:blank``. Characters not allowed in
    a URI, including line breaks, are percent-encoded. Duplicate rows each get a record, and are all
    responses if they tie for the lowest id. A page with a null id is never the target of a revisit.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    archives_uri = SharedPath(spark, f"{base_dir}/archives").full_uri()
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return rows_to_batches(
            _write_files(iter_rows(batches), archives_uri, archive_bytes, warc_date)
        )

    map_batches(
        _with_original_page_ids(pages, min_revisit_bytes), write_records, INDEX_SCHEMA
    ).write.parquet(f"{base_dir}/index")
    return read_index(spark, base_dir)


def read_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the index, which lists each record's page id, URL, type, payload digest, archive, offset and length."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{base_dir}/index")


def read_records(
    index_rows: DataFrame, base_dir: str, max_gap_bytes: int = 64 * 1024
) -> DataFrame:
    """Read the record for each index row, coalescing reads that are at most ``max_gap_bytes`` apart.

    A response includes its ``payload``, verified against its digest. A revisit has no payload; it has
    the original payload's size and digest, and the original page id in ``refers_to``. Rows with a null
    archive, offset or length are skipped, and duplicate index rows produce duplicate records.
    """
    archives_uri = SharedPath(
        index_rows.sparkSession, f"{base_dir}/archives"
    ).full_uri()

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return rows_to_batches(
            map(
                parse_record,
                _read_members(iter_rows(batches), archives_uri, max_gap_bytes),
            )
        )

    locations = index_rows.selectExpr(
        "archive", "offset", "length", f"offset DIV {STRIPE_BYTES} AS stripe"
    ).dropna()
    # Repartition explicitly, or Spark would size the tasks by the small index rows rather than by the records.
    partitioned = locations.repartition(
        settings.get_shuffle_partitions(index_rows.sparkSession), "archive", "stripe"
    )
    return map_batches(
        partitioned.sortWithinPartitions("archive", "offset"),
        read_ranges,
        RECORDS_SCHEMA,
    )


def coalesce_read_ranges(
    locations: Iterable[dict], max_gap_bytes: int
) -> Iterator[tuple[int, int, list[dict]]]:
    """Merge nearby record locations, sorted by ``offset``, into ``(start, end, locations)`` read ranges."""
    range_locations, end = [], 0
    for location in locations:
        if range_locations and location["offset"] - end > max_gap_bytes:
            yield range_locations[0]["offset"], end, range_locations
            range_locations = []
        range_locations.append(location)
        end = max(end, location["offset"] + location["length"])
    if range_locations:
        yield range_locations[0]["offset"], end, range_locations


def parse_record(member: bytes) -> dict:
    """Parse one gzip member into a row. Raises ``ValueError`` if a payload does not match its digest."""
    warc_header, _, body = zlib.decompress(member, GZIP_FORMAT).partition(BLANK_LINE)
    fields = _parse_headers(warc_header)
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        BLANK_LINE
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == RESPONSE
    if is_response and _payload_digest(payload) != digest:
        raise ValueError(f"The payload of {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_bytes": (
            len(payload)
            if is_response
            else int(_parse_headers(http_header)["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _with_original_page_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Tag duplicate payloads with their lowest page id. Compares by SHA-256 because SHA-1 has known collisions."""
    payload = F.coalesce(quoted_column("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        quoted_column("page_id").cast("bigint"),
        valid_utf8_column("url"),
        payload,
        F.sha2(payload, 256),
    )
    hashed_pages = hashed_pages.toDF("page_id", "url", "payload", "content")
    by_content = hashed_pages.filter(
        F.octet_length("payload") >= min_revisit_bytes
    ).groupBy("content")
    original_ids = by_content.agg(
        F.when(F.count("*") > 1, F.min("page_id")).alias("original")
    ).dropna()
    return lookup_join(hashed_pages, stage(original_ids), "content")


def _write_files(
    pages: Iterator[dict], archives_uri: str, archive_bytes: int, warc_date: str
) -> Iterator[dict]:
    fs, path = FileSystem.from_uri(archives_uri)
    for first_page in pages:
        fs.create_dir(path)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(
            f"{path}/{filename}", compression=None, buffer_size=1 << 20
        ) as archive:
            for page in chain([first_page], pages):
                index_entry, member = _build_record(page, warc_date)
                yield index_entry | {
                    "archive": filename,
                    "offset": archive.tell(),
                    "length": len(member),
                }
                archive.write(member)
                if archive.tell() >= archive_bytes:
                    break


def _build_record(page: dict, warc_date: str) -> tuple[dict, bytes]:
    """Return a page's index entry (without its archive location) and its gzipped WARC record."""
    is_revisit = page["original"] not in (None, page["page_id"])
    url = quote(page["url"] or "about:blank", safe=string.punctuation)
    digest = _payload_digest(page["payload"])
    block = HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode() + (
        b"" if is_revisit else page["payload"]
    )
    # Derive the original record's id deterministically from its page and payload so that other tasks can reference it.
    original_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{page['original']} {page['content']} {warc_date}"
    )
    record_id = uuid.uuid4() if is_revisit or page["original"] is None else original_id
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{original_id.urn}>"
        fields["Refers-To-Page-ID"] = page["original"]
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    member = zlib.compress(
        warc_header.encode() + BLANK_LINE + block + BLANK_LINE, GZIP_LEVEL, GZIP_FORMAT
    )
    index_entry = {
        "page_id": page["page_id"],
        "url": url,
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
    }
    return index_entry, member


def _read_members(
    locations: Iterable[dict], archives_uri: str, max_gap_bytes: int
) -> Iterator[bytes]:
    fs, path = FileSystem.from_uri(archives_uri)
    for (filename, _), stripe_locations in groupby(
        locations, itemgetter("archive", "stripe")
    ):
        with fs.open_input_file(f"{path}/{filename}") as archive:
            for start, end, range_locations in coalesce_read_ranges(
                stripe_locations, max_gap_bytes
            ):
                data = archive.read_at(end - start, start)
                for location in range_locations:
                    yield data[
                        location["offset"]
                        - start : location["offset"]
                        - start
                        + location["length"]
                    ]


def _parse_headers(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
