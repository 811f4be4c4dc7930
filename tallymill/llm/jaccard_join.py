"""Find near-duplicate document pairs and clusters with an exact Jaccard join on word shingle sets.

Implements the grouped prefix join of Bouros, Ge and Mamoulis ("Spatio-textual similarity joins", 2012).
With shingles globally ordered by ascending frequency, two similar sets must share a shingle in their
short prefixes. Sets with the same size and prefix form a group. Group pairs are filtered by size and
position before being expanded to member pairs for verification.

Computing connected components does not require every pair in a near-duplicate cluster. The first pass
connects these clusters by comparing each group with the leader of each of its prefix shingles. The
second checks every candidate pair that still spans different components, so no connection is missed.

Both sides of each join are plain shuffles of materialized tables, so adaptive query execution can
split partitions skewed by hot shingles, groups and leaders.
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    run_start_mask,
    utf8_bytes,
    rolling_hashes,
    word_hashes,
)
from tallymill.llm.matching import (
    to_byte_planes,
    find_matching_occurrences,
    build_occurrences,
    unpack_records,
)
from tallymill.llm.tables import quoted_column, filter_by_ids
from tallymill.llm.tasks import (
    ColumnBatch,
    add_columns,
    map_batches,
    map_groups,
    slice_batches,
)
from tallymill.operators.components import connected_components
from tallymill.sources.scratch import checkpoint, short_lived_stages, stage

COUNTER_DTYPE = np.dtype("<u4")
COUNTER_STRIPES = 64

# A hash collision between prefix shingles only adds a candidate, so 56 bits are enough.
POSTING_HASH_SHIFT = np.uint64(8)


class SimilarPairs(NamedTuple):
    """Join result: ``links`` holds similar representative pairs; ``membership`` maps documents to representatives."""

    links: DataFrame
    membership: DataFrame


def near_duplicate_components(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    counters: int = 1 << 22,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per id with ``n_shingles``, ``component_id`` (the component's minimum id) and ``n_rows``.

    Text is split on ASCII whitespace, with A-Z lowercased. Each text becomes a set of distinct
    shingles, compared by 64-bit hash; a text with fewer than ``shingle_words`` words is one shingle.
    Two documents match if their Jaccard similarity is at least ``min_percent`` percent. Shingles are
    ordered by their counts in a hash table of ``counters`` buckets, which must be a power of two.
    More buckets reduce the number of candidates without changing the result.

    Texts that are null or contain no words never match. Rows with the same id are treated as one
    document, which can match on any of its texts and reports its largest set size. Rows with a null
    id never match and are aggregated into one result row with a null id. Other columns are ignored.
    """
    with short_lived_stages():
        index = _PrefixIndex(
            _texts(documents, id_column, text_column),
            shingle_words,
            min_percent,
            counters,
        )
        components = checkpoint(_assign_components(index))
    return components.toDF(id_column, "n_shingles", "component_id", "n_rows")


def similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    counters: int = 1 << 22,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SimilarPairs:
    """Return all matching pairs of distinct shingle sets, using the rules of :func:`near_duplicate_components`.

    ``membership`` maps each id to its ``representative_id``, the minimum id with an identical set, so
    exact duplicates are never paired. ``links`` has one row per matching pair of representatives:
    ``left_id``, the greater ``right_id`` and their Jaccard ``similarity``. Its row count grows
    quadratically with the size of a near-duplicate cluster; components are sufficient for deduplication.

    Rows with a null id or no words are excluded from both tables. An id with multiple texts has a
    membership for each set, and each pair reports its highest similarity. Other columns are ignored.
    """
    with short_lived_stages():
        index = _PrefixIndex(
            _texts(documents, id_column, text_column),
            shingle_words,
            min_percent,
            counters,
        )
        matches = index.verified(
            _unconnected_candidate_pairs(
                index.postings, index.members.withColumn("component", F.col("member"))
            )
        )
        pair_ids = F.least("left", "right").alias("left_id"), F.greatest(
            "left", "right"
        ).alias("right_id")
        links = checkpoint(
            matches.groupBy(*pair_ids).agg(F.max("similarity").alias("similarity"))
        )
        return SimilarPairs(
            links,
            checkpoint(index.copies.distinct()).toDF(id_column, "representative_id"),
        )


class _PrefixIndex:
    """Materialized join tables. Each distinct set is a ``member`` of one ``group``; postings are stored per group."""

    def __init__(
        self, texts: DataFrame, shingle_words: int, min_percent: int, counters: int
    ):
        if (
            not 0 < min_percent <= 100
            or shingle_words < 1
            or counters < COUNTER_STRIPES
            or counters & (counters - 1)
        ):
            raise ValueError(
                "Expected a percentage, at least one word, and a power of two of at least 64 counters"
            )
        self._texts = texts
        self._shingle_words = shingle_words
        self._min_percent = min_percent
        counts = _count_shingles(texts, shingle_words, counters)
        broadcast_counts = texts.sparkSession.sparkContext.broadcast(counts)
        self.described = stage(
            _compute_signatures(texts, broadcast_counts, shingle_words, min_percent)
        )
        broadcast_counts.unpersist()

        valid_docs = self.described.filter(
            F.col("doc").isNotNull() & (F.col("size") > 0)
        )
        self.sets = stage(
            valid_docs.groupBy("set_key", "group_key", "size", "parity").agg(
                F.min("doc").alias("member")
            )
        )
        self.copies = valid_docs.join(self.sets, "set_key").select("doc", "member")
        group_ids = stage(
            self.sets.groupBy("group_key").agg(F.min("member").alias("group"))
        )
        self.members = stage(
            self.sets.join(group_ids, "group_key").select("member", "group")
        )
        self.postings = stage(
            _shared_postings(
                valid_docs, min_percent, int(counts.sum()) * (101 - min_percent) // 100
            )
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        return stage(
            _verify(
                candidates,
                self.sets,
                self._texts,
                self._shingle_words,
                self._min_percent,
            )
        )


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(
        quoted_column(id_column).cast("bigint"),
        quoted_column(text_column).cast("string"),
    ).toDF("doc", "text")


def _assign_components(index: _PrefixIndex) -> DataFrame:
    initial_edges = index.verified(_leader_pairs(index.postings).union(index.members))
    components = connected_components(
        initial_edges.drop("similarity").union(index.copies), "left", "right"
    )
    labeled_members = stage(_with_component(index.members, "member", components))
    remaining_edges = index.verified(
        _unconnected_candidate_pairs(index.postings, labeled_members)
    )
    if not remaining_edges.isEmpty():
        components = connected_components(
            remaining_edges.drop("similarity").union(components), "left", "right"
        )

    sizes = index.described.groupBy("doc").agg(
        F.max("size").alias("n_shingles"), F.count("*").alias("n_rows")
    )
    return _with_component(sizes, "doc", components).select(
        "doc", "n_shingles", "component", "n_rows"
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    data, offsets = utf8_bytes(texts)
    is_uppercase = (data >= ord("A")) & (data <= ord("Z"))
    words = word_hashes(Ragged(data | is_uppercase.view(np.uint8) << 5, offsets))
    pad_lengths = np.where(
        words.lengths > 0, np.maximum(shingle_words - words.lengths, 0), 0
    )
    if pad_lengths.any():
        padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_lengths), 0)
        words = Ragged(padded, lengths_to_offsets(words.lengths + pad_lengths))
    shingles = rolling_hashes(words.values, shingle_words)
    for start, length in zip(words.bounds.tolist(), words.lengths.tolist()):
        doc_shingles = np.sort(
            shingles[start : start + max(length - shingle_words + 1, 0)]
        )
        yield doc_shingles[run_start_mask(doc_shingles)]


def _counter_indices(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    return shingles.view(np.int64) & (num_buckets - 1)


def _count_shingles(texts: DataFrame, shingle_words: int, counters: int) -> np.ndarray:
    """Count the shingles of all documents per bucket of a fixed-size hash table."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        counts = np.zeros(counters, COUNTER_DTYPE)
        for batch in slice_batches(batches):
            shingles = np.concatenate(list(shingle_sets(batch["text"], shingle_words)))
            np.add.at(
                counts, _counter_indices(shingles, counters), COUNTER_DTYPE.type(1)
            )
        if counts.any():
            compressed = [
                zstandard.compress(to_byte_planes(stripe), 1)
                for stripe in np.split(counts, COUNTER_STRIPES)
            ]
            yield {"stripe": list(range(COUNTER_STRIPES)), "pack": compressed}

    def sum_stripe_counts(batches: Iterator[pa.RecordBatch]) -> ColumnBatch:
        first = next(batches)
        total = sum(
            unpack_records(chain([first], batches), COUNTER_DTYPE),
            np.zeros(counters // COUNTER_STRIPES, np.int64),
        )
        saturated = np.minimum(total, np.iinfo(COUNTER_DTYPE).max).astype(COUNTER_DTYPE)
        return {
            "stripe": first["stripe"][:1],
            "pack": [zstandard.compress(to_byte_planes(saturated), 1)],
        }

    schema = "stripe int, pack binary"
    stripes = map_groups(
        map_batches(texts.select("text"), count_partition, schema),
        "stripe",
        sum_stripe_counts,
        schema,
    )
    totals = list(
        unpack_records(stripes.toArrow().sort_by("stripe").to_batches(), COUNTER_DTYPE)
    )
    return np.concatenate(totals) if totals else np.zeros(counters, COUNTER_DTYPE)


def _compute_signatures(
    texts: DataFrame, counts: Broadcast, shingle_words: int, min_percent: int
) -> DataFrame:
    """Compute each text's ``size``, ``prefix`` and ``parity`` bits, plus hash keys identifying its set and group."""

    def compute_signature(shingles: np.ndarray) -> tuple:
        size, frequencies = len(shingles), counts.value
        prefix_length = size - (size * min_percent + 99) // 100 + 1
        ranked = np.sort(
            frequencies.take(_counter_indices(shingles, len(frequencies))).astype(
                np.int64
            )
            << 31
            | np.arange(size)
        )
        prefix = shingles[ranked[:prefix_length] & (1 << 31) - 1].tobytes()
        num_bits = max(64, 1 << size.bit_length())
        parity = np.packbits(
            np.bincount(_counter_indices(shingles, num_bits), minlength=num_bits) & 1
        ).tobytes()
        return (
            size,
            xxhash.xxh3_128_digest(shingles),
            xxhash.xxh3_128_digest(prefix, seed=size),
            prefix,
            parity,
        )

    def compute_batch_signatures(batch: pa.RecordBatch) -> ColumnBatch:
        signatures = map(compute_signature, shingle_sets(batch["text"], shingle_words))
        return dict(
            zip(
                ("size", "set_key", "group_key", "prefix", "parity"),
                map(list, zip(*signatures)),
            )
        )

    schema = (
        "size bigint, set_key binary, group_key binary, prefix binary, parity binary"
    )
    return add_columns(
        texts, compute_batch_signatures, schema, text=F.col("text")
    ).drop("text")


def _shared_postings(
    signatures: DataFrame, min_percent: int, expected: int
) -> DataFrame:
    """Return postings for prefix shingles shared by multiple groups. ``group`` is the group's minimum document id.

    Positional filter: from their first shared shingle onward, both sets must have enough shingles
    to meet the overlap required by their sizes. ``reach`` is the resulting maximum size of the other set.
    """

    def extract_prefix_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches):
            data, byte_offsets = utf8_bytes(batch["prefix"])
            prefixes = Ragged(data.view("<u8"), byte_offsets // 8)
            yield build_occurrences(
                name=prefixes.values >> POSTING_HASH_SHIFT,
                owner=np.repeat(batch["group"].to_numpy(), prefixes.lengths),
                start=np.arange(len(prefixes.values))
                - np.repeat(prefixes.bounds[:-1], prefixes.lengths),
                length=np.repeat(batch["size"].to_numpy(), prefixes.lengths),
            )

    groups = signatures.groupBy("size", "prefix").agg(F.min("doc").alias("group"))
    sorted_groups = groups.sortWithinPartitions("group", "size", "prefix")
    max_other_size = F.expr(
        f"{100 + min_percent}L * (length - start) DIV {min_percent} - length"
    )
    occurrences = find_matching_occurrences(
        sorted_groups, extract_prefix_shingles, expected, with_first=True
    )
    return occurrences.select("name", "owner", "length", max_other_size).toDF(
        "shingle", "group", "size", "reach"
    )


def _passes_size_filter() -> Column:
    return (F.col("other_size") <= F.col("reach")) & (
        F.col("size") <= F.col("other_reach")
    )


def _leader_pairs(postings: DataFrame) -> DataFrame:
    """Pair each group with its shingles' leaders: the most representative groups, with the fewest rarer shingles."""
    sort_key = F.struct(F.col("size") / F.col("reach"), "group", "size", "reach")
    leaders = postings.groupBy("shingle").agg(F.min(sort_key).alias("best"))
    leaders = leaders.select("shingle", "best.group", "best.size", "best.reach").filter(
        F.col("size") <= F.col("reach")
    )
    pairs = postings.join(
        stage(leaders.toDF("shingle", "leader", "other_size", "other_reach")), "shingle"
    )
    return pairs.filter(_passes_size_filter()).select("group", "leader")


def _unconnected_candidate_pairs(postings: DataFrame, members: DataFrame) -> DataFrame:
    """Return all member pairs that pass the group filters and belong to different components.

    Joins run at component level first and exclude same-component pairs, so an already connected
    cluster costs only one row per member.
    """
    group_components = stage(members.select("group", "component").distinct())
    labeled_postings = stage(postings.join(group_components, "group"))
    # In a similar pair, the first shared shingle occurs early enough in the smaller set that size <= reach.
    smaller = labeled_postings.filter(F.col("size") <= F.col("reach")).select(
        "shingle", "component", "size", "reach", "group"
    )
    smaller = smaller.toDF(
        "shingle", "other_component", "other_size", "other_reach", "other_group"
    )
    block_keys = ["shingle", "other_component", "other_size"]
    blocks = stage(
        smaller.groupBy(block_keys).agg(F.max("other_reach").alias("other_reach"))
    )

    is_ordered = F.array("other_size", "other_component") < F.array("size", "component")
    is_candidate = (F.col("component") != F.col("other_component")) & is_ordered
    block_matches = (
        labeled_postings.join(blocks, "shingle")
        .filter(is_candidate & _passes_size_filter())
        .drop("other_reach")
    )
    pair_keys = ["group", "component", "other_group", "other_component"]
    prefix_pairs = (
        block_matches.join(smaller, block_keys)
        .filter(_passes_size_filter())
        .select(pair_keys)
        .distinct()
    )
    same_group_pairs = group_components.join(
        group_components.toDF("other_group", "other_component"),
        F.col("group") == F.col("other_group"),
    )
    pairs = prefix_pairs.union(
        same_group_pairs.filter(F.col("other_component") < F.col("component"))
    )

    other_members = members.select("group", "component", "member").toDF(
        "other_group", "other_component", "other_member"
    )
    return (
        pairs.join(members, pair_keys[:2])
        .join(other_members, pair_keys[2:])
        .select("member", "other_member")
    )


def _verify(
    candidates: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    min_percent: int,
) -> DataFrame:
    """Return matching pairs with their ``similarity``, fetching texts only for pairs that pass the parity filter."""

    def compare_parities(batch: pa.RecordBatch) -> ColumnBatch:
        return {
            "least_difference": list(
                map(
                    _hamming_distance,
                    batch["left"].to_pylist(),
                    batch["right"].to_pylist(),
                )
            )
        }

    def compute_jaccard(batch: pa.RecordBatch) -> ColumnBatch:
        similarities = []
        for left, right in zip(
            shingle_sets(batch["left"], shingle_words),
            shingle_sets(batch["right"], shingle_words),
        ):
            overlap = len(np.intersect1d(left, right, assume_unique=True))
            union_size = len(left) + len(right) - overlap
            similarities.append(
                overlap / union_size
                if overlap and 100 * overlap >= min_percent * union_size
                else None
            )
        return {"similarity": similarities}

    pairs = candidates.toDF("left", "right").filter("left != right").distinct()
    pair_signatures = _join_pair_details(pairs, sets.select("member", "size", "parity"))
    pair_signatures = add_columns(
        pair_signatures,
        compare_parities,
        "least_difference bigint",
        left=F.col("left_parity"),
        right=F.col("right_parity"),
    )
    scaled_max_difference = (100 - min_percent) * (
        F.col("left_size") + F.col("right_size")
    )
    filtered_pairs = stage(
        pair_signatures.filter(
            (100 + min_percent) * F.col("least_difference") <= scaled_max_difference
        ).select("left", "right")
    )
    if filtered_pairs.isEmpty():
        return filtered_pairs.withColumn("similarity", F.lit(None).cast("double"))

    doc_ids = filtered_pairs.select(F.explode(F.array("left", "right")).alias("doc"))
    pair_texts = _join_pair_details(
        filtered_pairs, stage(filter_by_ids(texts, doc_ids, "left_semi"))
    )
    text_columns = {"left": F.col("left_text"), "right": F.col("right_text")}
    return (
        add_columns(pair_texts, compute_jaccard, "similarity double", **text_columns)
        .select("left", "right", "similarity")
        .dropna()
    )


def _hamming_distance(parity: bytes, other: bytes) -> int:
    """Return a lower bound on the size of two sets' symmetric difference, as each shingle flips at most one bit."""
    bitmaps = np.frombuffer(parity + other, np.uint64).reshape(
        -1, min(len(parity), len(other)) // 8
    )
    return int.from_bytes(
        np.bitwise_xor.reduce(bitmaps).tobytes(), "little"
    ).bit_count()


def _join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Join ``details``, whose first column is a document id, to both sides of each pair as ``left_*`` and ``right_*``.

    Leaders are on the right, which is joined last. The pairs already include the left details by then,
    so the byte size of a leader's partition reflects its processing cost and it is split accordingly.
    """
    for side in ("left", "right"):
        pairs = pairs.join(
            details.toDF(side, *(f"{side}_{name}" for name in details.columns[1:])),
            side,
        )
    return pairs


def _with_component(
    rows: DataFrame, node_column: str, components: DataFrame
) -> DataFrame:
    joined = rows.join(
        components.withColumnRenamed("node", node_column), node_column, "left"
    )
    return joined.withColumn("component", F.coalesce("component", node_column))
