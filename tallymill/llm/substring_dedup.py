"""Removing passages that an earlier document already holds, found through recompression symbols.

Three Spark passes match ever smaller symbols across the corpus, each on what the last left open:

1. High symbols, of several windows' length. One that an earlier document shares proves a long
   repeat, and all windows in it are settled.
2. The top interior symbol of each other window, with the words around it. Neighbouring windows
   have the same one, so there are few, and a window whose symbol is not shared cannot repeat.
3. The windows of shared symbols, which fixes the exact ends of each repeat.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.arrays import (
    Ragged,
    combine,
    span_coverage_mask,
    run_start_mask,
    utf8_bytes,
    rolling_hashes,
    word_hashes,
    find_word_boundaries,
)
from tallymill.llm.matching import find_matching_occurrences, build_occurrences
from tallymill.llm.recompression import long_symbols, top_interior_symbols
from tallymill.llm.tables import quoted_column, columns_except
from tallymill.llm.tasks import ColumnBatch, add_columns, slice_batches

WINDOWS_PER_HIGH_SYMBOL = 4
TYPICAL_WORD_BYTES = 6

# A false match of interior symbols only sends a few more windows to the last pass, so 48 bits are enough.
INTERIOR_HASH_SHIFT = np.uint64(16)

RESULT_SCHEMA = "kept_text string, n_words bigint, n_removed bigint, removed array<struct<start:int,end:int>>"
RESULT_COLUMNS = ("kept_text", "n_words", "n_removed", "removed")


def deduplicate_substrings(
    documents: DataFrame,
    window: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each word within ``window`` consecutive words that a document with a smaller id also holds.

    Words are parted by ASCII white space and compared as they are. Windows are judged on the
    input, and repeats inside one document stay. Passages count as equal if two 64-bit hashes are.

    Every row is returned with these columns, which replace any of the same name: ``kept_text``,
    ``n_words``, ``n_removed`` and ``removed``, the half-open spans of word numbers that went.
    The white space between kept words stays as it was, so a text without repeats, a short, empty
    or null one included, is unchanged. Rows with the same id are cut each on its own and are not
    earlier than one another. A row without an id is neither cut nor earlier than any other.
    """
    if window < 2:
        raise ValueError("A window has at least two words")
    rows = documents.select(
        quoted_column(id_column).cast("bigint").alias("owner"),
        quoted_column(text_column).cast("string").alias("text"),
        F.struct(*columns_except(documents, text_column)).alias("others"),
    )
    words = (
        rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // TYPICAL_WORD_BYTES
    # Every pass takes these rows whole. Spark then sees the same shuffle beneath all, and moves the texts once.
    homed = rows.withColumn(
        "home", F.coalesce("owner", F.xxhash64("text"))
    ).repartition("home")
    texts = homed.withColumn(
        "version",
        F.dense_rank().over(Window.partitionBy("home").orderBy("owner", "text")),
    )

    proven = _find_shared_spans(
        texts, _high_symbols, window, words // window, with_first=False
    )
    suspect = _find_shared_spans(
        _with_spans(texts, proven),
        _interior_symbols,
        window,
        4 * words // window,
        with_first=True,
    )
    confirmed = _find_shared_spans(
        _with_spans(texts, suspect), _suspect_windows, window, words, with_first=False
    )

    marked = _with_spans(texts, proven, confirmed)
    cut = add_columns(
        marked, _cut_out, RESULT_SCHEMA, text=F.col("text"), spans=F.col("spans")
    )
    original = [
        (F.col("text") if name == text_column else F.col("others")[name]).alias(name)
        for name in documents.drop(*RESULT_COLUMNS).columns
    ]
    return cut.select(*original, *RESULT_COLUMNS)


def _find_shared_spans(
    texts: DataFrame, name_spans: Callable, window: int, expected: int, with_first: bool
) -> DataFrame:
    """One pass: per ``home``, the ``spans`` whose names are matched in another document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for part in slice_batches(batches):
            yield name_spans(part.filter(part["owner"].is_valid()), window)

    find.__name__ = name_spans.__name__
    matched = find_matching_occurrences(texts, find, expected, with_first)
    spans = matched.select(
        F.col("owner").alias("home"), "version", "start", "length"
    ).repartition("home")
    return spans.groupBy("home").agg(
        F.collect_list(F.struct("version", "start", "length")).alias("spans")
    )


def _with_spans(texts: DataFrame, *found: DataFrame) -> DataFrame:
    """Each text with the ``spans`` that some passes found in it."""
    names = [f"spans_{number}" for number in range(len(found))]
    joined = texts
    for name, spans in zip(names, found):
        joined = joined.join(
            spans.withColumnRenamed("spans", name).hint("merge"), "home", "left"
        )
    spans = F.concat(*(F.coalesce(name, F.array()) for name in names))
    return joined.select(
        *texts.columns,
        F.filter(spans, lambda span: span.version == F.col("version")).alias("spans"),
    )


def _high_symbols(part: pa.RecordBatch, window: int) -> np.ndarray:
    words = word_hashes(utf8_bytes(part["text"]))
    return _occurrences_with_checksum(
        part, words, *long_symbols(words, WINDOWS_PER_HIGH_SYMBOL * window)
    )


def _interior_symbols(part: pa.RecordBatch, window: int) -> np.ndarray:
    """One occurrence for each stretch of unsettled windows with the same top interior symbol."""
    words = word_hashes(utf8_bytes(part["text"]))
    proven_starts, proven_ends = _span_offsets(part, words)
    settled = span_coverage_mask(
        len(words.values), proven_starts, proven_ends - window + 1
    )
    starts = np.flatnonzero(words.window_starts(window) & ~settled)
    top = top_interior_symbols(words, starts, window)
    # The symbol may be one common word. Half a window of words around it makes a match by chance rare.
    context = window // 2 + 1
    context_starts = np.clip(
        (top.starts + top.ends - context) // 2, starts, starts + window - context
    )
    names = (
        combine(top.names, rolling_hashes(words.values, context)[context_starts])
        >> INTERIOR_HASH_SHIFT
    )
    heads = np.flatnonzero(
        run_start_mask(names) | run_start_mask(starts - np.arange(len(starts)))
    )
    return _build_batch_occurrences(
        part,
        words,
        starts[heads],
        name=names[heads],
        length=np.diff(heads, append=len(starts)),
    )


def _suspect_windows(part: pa.RecordBatch, window: int) -> np.ndarray:
    part = part.filter(pc.greater(part["spans"].value_lengths(), 0))
    words = word_hashes(utf8_bytes(part["text"]))
    starts = np.flatnonzero(
        span_coverage_mask(len(words.values), *_span_offsets(part, words))
    )
    return _occurrences_with_checksum(
        part,
        words,
        rolling_hashes(words.values, window)[starts],
        starts,
        starts + window,
    )


def _occurrences_with_checksum(
    part: pa.RecordBatch,
    words: Ragged,
    names: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Occurrences that decide a removal. The sum of their words' hashes must agree as well as their names."""
    sums = np.append(np.uint64(0), np.cumsum(words.values))
    return _build_batch_occurrences(
        part,
        words,
        starts,
        name=names,
        check=sums[ends] - sums[starts],
        length=ends - starts,
    )


def _build_batch_occurrences(
    part: pa.RecordBatch, words: Ragged, starts: np.ndarray, **fields: np.ndarray
) -> np.ndarray:
    rows = words.row_of(starts)
    owners = part["owner"].to_numpy()
    versions = part["version"].to_numpy()
    return build_occurrences(
        owner=owners[rows],
        version=versions[rows],
        start=starts - words.bounds[rows],
        **fields,
    )


def _span_offsets(part: pa.RecordBatch, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Where the rows' ``spans`` start and end among the words of the whole slice."""
    spans = part["spans"].flatten()
    starts = (
        np.repeat(words.bounds[:-1], part["spans"].value_lengths().to_numpy())
        + spans.field("start").to_numpy()
    )
    return starts, starts + spans.field("length").to_numpy()


def _cut_out(part: pa.RecordBatch) -> ColumnBatch:
    """Drop each stretch of covered words with the white space after it, or before it if it ends its text."""
    texts = utf8_bytes(part["text"])
    words, word_ends = find_word_boundaries(texts)
    gone = np.pad(span_coverage_mask(len(word_ends), *_span_offsets(part, words)), 1)
    edge = gone[1:] != gone[:-1]
    edge[words.bounds] = True
    starts = np.flatnonzero(edge & gone[1:])
    ends = np.flatnonzero(edge & gone[:-1])
    rows = words.row_of(starts)

    keep = np.ones(len(texts.values), bool)
    dropped_bytes = np.zeros(len(texts.bounds), np.int64)
    for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
        if end < words.bounds[row + 1]:
            cut_from = words.values[start]
            cut_to = words.values[end]
        else:
            cut_from = (
                word_ends[start - 1] if start > words.bounds[row] else texts.bounds[row]
            )
            cut_to = texts.bounds[row + 1]
        keep[cut_from:cut_to] = False
        dropped_bytes[row + 1] += cut_to - cut_from
    kept = (
        Ragged(texts.values[keep], texts.bounds - np.cumsum(dropped_bytes))
        .to_binary()
        .view(pa.large_string())
    )

    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[rows], ends - words.bounds[rows]], ["start", "end"]
    )
    return {
        "kept_text": pc.if_else(part["text"].is_valid(), kept, None),
        "n_words": words.lengths,
        "n_removed": np.bincount(rows, ends - starts, len(part)).astype(np.int64),
        "removed": pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(part) + 1)), spans
        ),
    }
