"""Finding which of very many hashed names occur in more than one document.

Most names occur once, and a Spark row for each would cost far more than the name. Occurrences
therefore cross the shuffle as compressed packs, one row for each task and bucket of names, and
only the matched ones become rows. Each task first matches its own occurrences. Of a name it sends
those of the first owner to the name's bucket and scatters the rest, whose outcome it knows, so a
name that a third of all documents hold crowds no bucket.

A large corpus has so many buckets that a task would have only a few occurrences for each. They then
travel in hops, each of which settles one digit of the bucket's number, so that packs stay full.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tallymill import settings
from tallymill.llm.arrays import combine, run_start_mask
from tallymill.llm.tasks import ColumnBatch, map_batches, map_groups

OCCURRENCE_DTYPE = np.dtype(
    [
        ("name", "<u8"),
        ("check", "<u8"),
        ("owner", "<i8"),
        ("version", "<i4"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("matched", "?"),
    ]
)

OCCURRENCES_IN_MEMORY = 400_000
MAX_PACKS_PER_HOP = 4_096

PACKED_BUCKET_SCHEMA = "bucket int, pack binary"


def build_occurrences(**fields: np.ndarray | int) -> np.ndarray:
    """Records for :func:`matched_occurrences`. ``name`` and ``check`` are compared; fields left out are 0."""
    records = np.zeros(len(fields["name"]), OCCURRENCE_DTYPE)
    for field, values in fields.items():
        records[field] = values
    return records


def find_matching_occurrences(
    rows: DataFrame,
    find: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    expected: int,
    with_first: bool,
) -> DataFrame:
    """The occurrences that ``find`` yields and whose name a smaller ``owner`` also has.

    ``with_first`` adds those of that smallest owner. ``expected``, about how many occurrences
    there are, sizes the buckets. Returns ``name``, ``owner``, ``version``, ``start`` and ``length``.

    Each partition of ``rows`` must be sorted. Where an occurrence is sent depends on those that are
    matched with it, so a task that is run again after a loss has to see its rows in the same order.
    """
    buckets = max(
        settings.share_count(rows.sparkSession), -(-expected // OCCURRENCES_IN_MEMORY)
    )
    hops = math.ceil(math.log(buckets, MAX_PACKS_PER_HOP))
    radix = math.ceil(buckets ** (1 / hops))

    def deal_out(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for records in _coalesce_batches(find(batches)):
            any_bucket = (
                int(combine(records["name"], records["owner"].astype(np.uint64)).sum())
                % radix**hops
            )
            yield _partition_records(records, with_first, any_bucket, radix, hop=0)

    def relayed(packs: DataFrame, hop: int) -> DataFrame:
        def pass_on(batches: Iterator[pa.RecordBatch]) -> ColumnBatch:
            arrived = list(batches)
            records = _concat_records(list(unpack_records(arrived, OCCURRENCE_DTYPE)))
            return _partition_records(
                records, with_first, arrived[0]["bucket"][0].as_py(), radix, hop
            )

        return _map_buckets(packs, pass_on, PACKED_BUCKET_SCHEMA)

    def match_bucket(batches: Iterator[pa.RecordBatch]) -> ColumnBatch:
        records = _concat_records(list(unpack_records(batches, OCCURRENCE_DTYPE)))
        _mark_matches(records, with_first)
        found = records.take(np.flatnonzero(records["matched"]))
        carried = {
            field: found[field].copy()
            for field in ("owner", "version", "start", "length")
        }
        return {"name": found["name"].astype(np.int64), **carried}

    deal_out.__name__ = find.__name__
    packs = reduce(
        relayed, range(1, hops), map_batches(rows, deal_out, PACKED_BUCKET_SCHEMA)
    )
    return _map_buckets(
        packs,
        match_bucket,
        "name bigint, owner bigint, version int, start int, length int",
    )


def to_byte_planes(records: np.ndarray) -> bytes:
    """All first bytes of the records, then all second bytes, and so on. In that order they compress well."""
    return records.view(np.uint8).reshape(len(records), records.itemsize).T.tobytes()


def unpack_records(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """The records of each ``pack``, which holds their compressed :func:`byte_planes`."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for pack in batch["pack"].to_pylist():
            planes = np.frombuffer(decompressor.decompress(pack), np.uint8).reshape(
                dtype.itemsize, -1
            )
            yield planes.T.copy().reshape(-1).view(dtype)


def _map_buckets(
    packs: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Buckets are equally full, so they go to the tasks in turn. By hash, some would get three times their share."""
    in_turn = packs.repartitionById(
        settings.get_shuffle_partitions(packs.sparkSession), "bucket"
    )
    return map_groups(in_turn, "bucket", function, schema)


def _partition_records(
    records: np.ndarray, with_first: bool, bucket: int, radix: int, hop: int
) -> ColumnBatch:
    """The records packed for the buckets whose numbers differ from this one's in the digit of this hop."""
    salt = np.where(_mark_matches(records, with_first), records["owner"], 0).astype(
        np.uint64
    )
    place = radix**hop
    digits = (
        combine(records["name"], salt) // np.uint64(place) % np.uint64(radix)
    ).astype(np.uint16)
    order = np.argsort(digits, kind="stable")
    heads = np.flatnonzero(run_start_mask(digits[order]))
    compressor = zstandard.ZstdCompressor(level=1)
    return {
        "bucket": bucket
        + place * (digits[order[heads]].astype(np.int64) - bucket // place % radix),
        "pack": [
            compressor.compress(to_byte_planes(part))
            for part in np.split(records.take(order), heads[1:])
        ],
    }


def _mark_matches(records: np.ndarray, with_first: bool) -> np.ndarray:
    """Mark the matches among these records, and return which have a smaller owner's name."""
    order = np.argsort(records["name"])
    is_head = run_start_mask(records["name"][order])
    new_check = run_start_mask(records["check"][order])
    if (new_check & ~is_head).any():
        order = np.lexsort((records["check"], records["name"]))
        is_head |= run_start_mask(records["check"][order])
    heads = np.flatnonzero(is_head)
    group = np.cumsum(is_head) - 1
    owners = records["owner"][order]
    is_later = owners > np.minimum.reduceat(owners, heads)[group]
    records["matched"][
        order[
            np.logical_or.reduceat(is_later, heads)[group] if with_first else is_later
        ]
    ] = True
    later = np.zeros(len(records), bool)
    later[order[is_later]] = True
    return later


def _coalesce_batches(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    held, count = [], 0
    for part in parts:
        held.append(part)
        count += len(part)
        if count >= OCCURRENCES_IN_MEMORY:
            records = _concat_records(held)
            held = []
            count = 0
            yield records
    if count:
        yield _concat_records(held)


def _concat_records(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([part.view(np.uint8) for part in parts]).view(
        OCCURRENCE_DTYPE
    )
