"""Detect benchmark contamination in documents, including items whose numbers, names or units were changed.

Each text has two views: a verbatim view of its lowercased words, and a template view in which numbers,
names, units and pronouns become typed slots. Sliding windows (n-grams) from both views are joined to the
benchmark's windows by hash. Matches with the same relative offset between a document and an item form an
alignment. An alignment counts only if its slots are filled consistently: each value in the item maps to
one value in the document, and distinct names map to distinct names.
"""

from collections.abc import Iterable, Iterator
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import (
    Ragged,
    all_characters,
    space_padded_bytes,
    lengths_to_offsets,
    code_points,
    run_start_mask,
    hash_slices,
    utf8_bytes,
    rolling_hashes,
)
from tallymill.llm.bloom import BitSlicedBloom
from tallymill.llm.tables import quoted_column, valid_utf8_column
from tallymill.llm.tasks import ColumnBatch, map_batches, slice_batches
from tallymill.operators.lookup import lookup_join, estimate_row_bytes
from tallymill.sources.scratch import stage

SlotType = IntEnum("Slot", "NONE NUMBER NAME UNIT PRONOUN", start=0)
CharClass = IntEnum("Char", "GAP LETTER DIGIT IDEOGRAPH DIGIT_SEPARATOR", start=0)

# English number words, units of measurement and currency, and pronouns that may change when a name is replaced.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNITS = """
mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
inch inches foot feet ft yard mile
mg g kg milligram gram kilogram ounce oz pound lb ton tonne ml l milliliter millilitre liter litre cup pint quart gallon
second sec minute min hour hr h day week month year mph kph degree celsius fahrenheit kelvin percent
cent dollar euro yen rupee usd eur gbp watt volt joule newton calorie acre hectare byte kb mb gb
""".split()
PRONOUNS = (
    "he she they him her them his hers their theirs himself herself themselves".split()
)

# Japanese kana and common Chinese characters are written without spaces, so each counts as one word.
IDEOGRAPHS = slice(0x3040, 0xA000)

FILTER_SLOTS_PER_WINDOW = 256
MAX_FILTER_SLOTS = 1 << 26

WINDOWS_SCHEMA = "hash bigint, place int, first int, end int, slots array<struct<word:int,kind:int,value:bigint>>"


class TextView(NamedTuple):
    """Texts encoded as ``symbols``, each with a slot type, a value and a starting word offset in ``word_edges``."""

    symbols: Ragged
    kinds: np.ndarray
    values: np.ndarray
    word_edges: np.ndarray


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_words: int = 13,
    min_item_words: int = 5,
    max_conflicts: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag documents that contain benchmark items.

    Returns one row per input row: the id, ``contaminated``, ``item_ids``, ``matched_words`` and
    ``reparameterised``.

    A document matches a ``benchmark`` item (``item_id``, ``text``) if consistent alignments of at least
    ``window_size`` symbols cover ``min_words`` words of the item, or all of a shorter item. Case and
    punctuation are ignored. ``matched_words`` is the highest coverage of any matched item, and
    ``reparameterised`` is true if any slot value differs. An alignment is consistent if names map
    one-to-one and numbers or units that are equal in the item are also equal in the document, with at
    most ``max_conflicts`` exceptions to allow for values that are equal by coincidence.

    Null items and items shorter than ``min_item_words`` words never match, as they are indistinguishable
    from ordinary prose. The same applies to template windows that are mostly placeholders. Duplicate
    items are reported under their minimum id. Null or empty documents are never flagged, and an empty
    benchmark flags nothing. Rows with the same id, including null, get the same result. Other columns
    are ignored.
    """
    texts = documents.select(
        quoted_column(id_column).cast("bigint").alias("doc"),
        valid_utf8_column(text_column).alias("text"),
    )
    item_windows = stage(
        _build_benchmark_windows(benchmark, window_size, min_item_words)
    )
    window_count, widths = item_windows.agg(
        F.count("*"), F.collect_set("width")
    ).first()
    filter_slots = min(
        FILTER_SLOTS_PER_WINDOW << window_count.bit_length(), MAX_FILTER_SLOTS
    )
    bloom_filter = BitSlicedBloom.build(
        item_windows.select(F.lit(0).alias("set_number"), "hash"), 1, filter_slots
    )

    candidates = _find_candidate_windows(texts, bloom_filter, widths).selectExpr(
        "doc", "hash", "place AS at", "slots.value AS fillers"
    )
    matches = lookup_join(
        candidates,
        item_windows,
        "hash",
        "inner",
        known_bytes=window_count * estimate_row_bytes(10 + 3 * window_size),
    )
    matched_items = _find_matched_items(matches, min_words, max_conflicts)
    contaminated_docs = matched_items.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("matched_words").cast("bigint").alias("matched_words"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )
    join_condition = F.col("id").eqNullSafe(F.col("doc"))
    return (
        texts.select(F.col("doc").alias("id"))
        .join(contaminated_docs, join_condition, "left")
        .select(
            F.col("id").alias(id_column),
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("matched_words", F.lit(0)).alias("matched_words"),
            F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
        )
    )


def _find_matched_items(
    matches: DataFrame, min_words: int, max_conflicts: int
) -> DataFrame:
    """Return the document-item pairs whose consistent alignments meet the coverage threshold.

    The size of each collected array is bounded by the item's length.
    """

    def collect_union(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    def count_conflicts(slots: Column, side: str) -> Column:
        """Count the distinct mappings in excess of one per value on the given side."""
        mappings = F.transform(
            slots, lambda slot: F.struct(slot.kind, slot.value, slot.filler)
        )
        values = F.transform(slots, lambda slot: F.struct(slot.kind, slot[side]))
        return F.size(F.array_distinct(mappings)) - F.size(F.array_distinct(values))

    pair_keys = ["doc", "item", "item_id", "item_words"]
    filled_slots = F.zip_with(
        "slots", "fillers", lambda slot, filler: slot.withField("filler", filler)
    )
    alignments = matches.repartition("doc").groupBy(
        *pair_keys, "view", F.col("at") - F.col("place")
    )
    word_indices = F.sequence("first", F.col("end") - 1)
    alignments = alignments.agg(
        collect_union(word_indices).alias("words"),
        collect_union(filled_slots).alias("slots"),
    )
    name_slots = F.filter("slots", lambda slot: slot.kind == SlotType.NAME.value)
    is_one_to_one = (
        count_conflicts(name_slots, "value") + count_conflicts(name_slots, "filler")
        == 0
    )
    consistent = alignments.filter(
        is_one_to_one & (count_conflicts(F.col("slots"), "value") <= max_conflicts)
    )
    coverage = consistent.groupBy(pair_keys).agg(
        F.size(collect_union(F.col("words"))).alias("matched_words"),
        F.bool_or(F.exists("slots", lambda slot: slot.value != slot.filler)).alias(
            "reparameterised"
        ),
    )
    return coverage.filter(
        F.col("matched_words") >= F.least("item_words", F.lit(min_words))
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int, min_item_words: int
) -> DataFrame:
    """Build sliding windows over the benchmark items. A view shorter than ``window_size`` forms a single window."""

    def extract_item_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnBatch]:
        for batch in slice_batches(batches):
            views = _build_text_views(batch["text"])
            for view_index, view in enumerate(views):
                widths = np.minimum(view.symbols.lengths, window_size)
                for width in np.unique(
                    widths[widths >= max(min(min_item_words, window_size), 1)]
                ).tolist():
                    width_mask = np.repeat(widths == width, view.symbols.lengths)
                    starts = np.flatnonzero(
                        view.symbols.window_starts(width) & width_mask
                    )
                    rows, columns = _extract_valid_windows(
                        view, starts, rolling_hashes(view.symbols.values, width), width
                    )
                    yield columns | {
                        "item": batch["item"].take(rows),
                        "item_id": batch["item_id"].take(rows),
                        "item_words": views[0].symbols.lengths[rows],
                        "view": np.full(len(rows), view_index),
                        "width": np.full(len(rows), width),
                    }

    items = benchmark.groupBy(valid_utf8_column("text").alias("text")).agg(
        F.min("item_id").cast("bigint").alias("item_id")
    )
    schema = f"{WINDOWS_SCHEMA}, item bigint, item_id bigint, item_words int, view int, width int"
    return map_batches(
        items.withColumn("item", F.xxhash64("text")), extract_item_windows, schema
    )


def _find_candidate_windows(
    texts: DataFrame, bloom_filter: BitSlicedBloom, widths: Iterable[int]
) -> DataFrame:
    """Return the document windows that pass the benchmark's Bloom filter. The rest are dropped map-side."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in slice_batches(batches):
            for view in _build_text_views(batch["text"]):
                for width in widths:
                    hashes = rolling_hashes(view.symbols.values, width)
                    rows, columns = _extract_valid_windows(
                        view,
                        np.flatnonzero(broadcast_filter.value.masks(hashes)),
                        hashes,
                        width,
                    )
                    yield columns | {"doc": batch["doc"].take(rows)}

    return map_batches(texts, probe_windows, f"{WINDOWS_SCHEMA}, doc bigint")


def _extract_valid_windows(
    view: TextView, starts: np.ndarray, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, ColumnBatch]:
    """Return row indices and columns for windows that lie within one text and are at least half literal words."""
    starts = starts[
        starts + width <= view.symbols.bounds[view.symbols.row_of(starts) + 1]
    ]
    starts = starts[
        2 * np.count_nonzero(view.kinds[starts[:, None] + np.arange(width)], axis=1)
        <= width
    ]
    rows = view.symbols.row_of(starts)
    positions = starts[:, None] + np.arange(width)
    first_word = view.word_edges[view.symbols.bounds[rows]]
    is_slot = view.kinds[positions] != SlotType.NONE
    fields = (
        view.word_edges[positions] - first_word[:, None],
        view.kinds[positions],
        view.values[positions].view(np.int64),
    )
    slots = pa.StructArray.from_arrays(
        [field[is_slot] for field in fields], ["word", "kind", "value"]
    )
    return rows, {
        "hash": hashes[starts].view(np.int64),
        "place": starts - view.symbols.bounds[rows],
        "first": view.word_edges[starts] - first_word,
        "end": view.word_edges[starts + width] - first_word,
        "slots": pa.ListArray.from_arrays(
            lengths_to_offsets(is_slot.sum(axis=1)), slots
        ),
    }


def _build_text_views(texts: pa.Array) -> tuple[TextView, TextView]:
    """Build the verbatim and template views. In the template view, a multi-word name or number is one slot."""
    words, text_offsets, follows_long_gap = _tokenize_words(texts)
    vocab = words.dictionary
    word_ids = words.indices.to_numpy()
    casefolded = pc.utf8_lower(pc.utf8_upper(pc.replace_substring(vocab, "ß", "ss")))
    singular = pc.utf8_rtrim(casefolded, "s")
    slot_masks = {
        SlotType.NUMBER: pc.or_(
            pc.utf8_is_decimal(pc.utf8_slice_codeunits(vocab, 0, 1)),
            _is_in(casefolded, NUMBER_WORDS),
        ),
        SlotType.UNIT: _is_in(singular, [unit.rstrip("s") for unit in UNITS]),
        SlotType.PRONOUN: _is_in(casefolded, PRONOUNS),
        SlotType.NAME: pc.utf8_is_title(vocab),
    }
    kinds = np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in slot_masks.values()],
        list(slot_masks),
    ).astype(np.uint8)
    data, byte_offsets = utf8_bytes(
        pc.if_else(slot_masks[SlotType.UNIT], singular, casefolded)
    )
    kinds = kinds.take(word_ids)
    values = hash_slices(data, byte_offsets[:-1], byte_offsets[1:]).take(word_ids)
    verbatim = TextView(
        Ragged(values, text_offsets),
        np.zeros_like(kinds),
        values,
        np.arange(len(values) + 1),
    )

    is_symbol_start = np.append(
        run_start_mask(kinds) | (kinds == SlotType.NONE.value) | follows_long_gap, True
    )
    is_symbol_start[text_offsets] = True
    word_edges = np.flatnonzero(is_symbol_start)
    kinds = kinds.take(word_edges[:-1])
    values = np.diff(np.append(np.uint64(0), np.cumsum(values)).take(word_edges))
    # Exclude pronouns from the consistency check, since one pronoun can refer to several people.
    values[kinds == SlotType.PRONOUN.value] = 0
    symbols = np.where(kinds == SlotType.NONE.value, ~values, kinds)
    return verbatim, TextView(
        Ragged(symbols, np.searchsorted(word_edges, text_offsets)),
        kinds,
        values,
        word_edges,
    )


def _is_in(words: pa.Array, word_list: list[str]) -> pa.Array:
    return pc.is_in(words, pa.array(word_list, words.type))


def _tokenize_words(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Tokenize texts into words and numbers.

    Returns the tokens, each text's token offset, and a mask of tokens preceded by more than one separator character.
    """
    data = space_padded_bytes(texts)
    points, byte_offsets = code_points(data)
    classes = _build_char_class_table().take(points.values)
    separators = np.flatnonzero(classes == CharClass.DIGIT_SEPARATOR.value)
    is_between_digits = (classes[separators - 1] == CharClass.DIGIT) & (
        classes[separators + 1] == CharClass.DIGIT
    )
    classes[separators] = np.where(is_between_digits, CharClass.DIGIT, CharClass.GAP)
    run_offsets = np.flatnonzero(
        np.append(
            run_start_mask(classes) | (classes == CharClass.IDEOGRAPH.value), True
        )
    )
    word_runs = np.flatnonzero(classes.take(run_offsets[:-1]))
    words = (
        Ragged(data.values, byte_offsets.take(run_offsets))
        .to_binary()
        .take(word_runs)
        .view(pa.large_string())
    )
    starts = run_offsets.take(word_runs)
    return (
        words.dictionary_encode(),
        np.searchsorted(starts, points.bounds),
        starts - run_offsets.take(word_runs - 1) > 1,
    )


@cache
def _build_char_class_table() -> np.ndarray:
    characters = all_characters()
    table = np.select(
        [np.char.isdecimal(characters), np.char.isalpha(characters)],
        [CharClass.DIGIT, CharClass.LETTER],
    )
    table[IDEOGRAPHS][table[IDEOGRAPHS] == CharClass.LETTER] = CharClass.IDEOGRAPH
    table[[ord("."), ord(",")]] = CharClass.DIGIT_SEPARATOR
    return table.astype(np.uint8)
