"""Language identification based on character n-gram membership.

Each language's n-grams are stored in one slice of a bit-sliced Bloom filter, so a lookup returns a
bitmask of all languages that contain an n-gram. Hits are counted per language over the whole text
and corrected for each filter's false positive rate. The highest-scoring language is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.arrays import (
    Ragged,
    all_characters,
    space_padded_bytes,
    code_points,
    combine,
)
from tallymill.llm.bloom import BitSlicedBloom
from tallymill.llm.tables import quoted_column, valid_utf8_column
from tallymill.llm.tasks import ColumnBatch, add_columns, map_batches, slice_batches
from tallymill.sources.scratch import stage

UNDETERMINED = "und"
NGRAM_LENGTHS = range(2, 5)
MAX_LANGUAGES = 512

# Minimum relative frequency for an n-gram to be added to a language's filter. Bounds the filter's fill ratio.
MIN_FREQUENCY = 1e-6
# Exclude n-grams that are far more frequent in another language, such as those from quoted foreign text.
MIN_SHARE_OF_TOP_FREQUENCY = 0.2

BITS_OF_MASK = np.arange(256)[:, None] >> np.arange(8) & 1
COUNTING_SLICE_BYTES = 2 * 1024 * 1024
SCORING_SLICE_BYTES = 96 * 1024


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: language labels in alphabetical order and their Bloom filters."""

    languages: list[str]
    filters: BitSlicedBloom
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and the fraction of its n-grams found in that language."""
        letters = _normalize_letters(texts)
        row_offsets = np.repeat(256 * np.arange(len(texts)), letters.lengths)
        hits = np.zeros((len(texts), len(self.false_positive_rates)))
        for hashes, invalid_indices in _hash_ngrams(letters):
            for plane in range(len(self.filters.planes)):
                masks = self.filters.masks(hashes, plane)
                masks[invalid_indices] = 0
                mask_counts = np.bincount(
                    row_offsets + masks, minlength=256 * len(texts)
                ).reshape(-1, 256)
                hits[:, 8 * plane : 8 * plane + 8] += mask_counts @ BITS_OF_MASK
        ngram_counts = sum(
            np.maximum(letters.lengths - length + 1, 0) for length in NGRAM_LENGTHS
        )
        fp_rates = np.minimum(self.false_positive_rates, np.nextafter(1, 0))
        scores = (
            (hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates) / (1 - fp_rates)
        )[:, : len(self.languages)]
        predictions = (
            np.array(self.languages, object)[scores.argmax(axis=1)]
            if self.languages
            else UNDETERMINED
        )
        return np.where(ngram_counts > 0, predictions, UNDETERMINED), scores.max(
            axis=1, initial=0
        ).clip(0, 1)


def train_language_model(
    labelled_df: DataFrame,
    bytes_per_language: int = 16_000_000,
    slots: int = 1 << 22,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Train on a hash-based sample of whole texts, about ``bytes_per_language`` for each language.

    Rows with no label or no letters contribute no n-grams, and duplicate texts count once. Without
    training data, the model has no languages and predicts ``und`` for every text.
    """
    training_df = (
        labelled_df.select(
            quoted_column(label_column).cast("string"), valid_utf8_column(text_column)
        )
        .toDF("language", "text")
        .dropna()
    )
    sample_key = F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53
    language_stats = training_df.groupBy("language").agg(
        F.sum(F.octet_length("text")), F.min(sample_key)
    )
    language_stats = sorted(language_stats.limit(MAX_LANGUAGES + 1).collect())
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} holds more than {MAX_LANGUAGES} languages")
    languages = [language for language, _, _ in language_stats]
    sample_thresholds = [
        max(bytes_per_language / max(total_bytes, 1), min_key)
        for _, total_bytes, min_key in language_stats
    ]

    language_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("language")) - 1
    ).cast("int")
    sampled_df = training_df.filter(
        sample_key
        <= F.get(F.lit(sample_thresholds).cast("array<double>"), language_index)
    )
    deduplicated_df = sampled_df.select(
        language_index.alias("set_number"), "text"
    ).distinct()
    partial_counts_df = map_batches(
        deduplicated_df, _count_ngrams, "set_number int, hash bigint, n bigint"
    )
    counts_df = stage(
        partial_counts_df.groupBy("set_number", "hash").agg(F.sum("n").alias("n"))
    )
    totals = dict(counts_df.groupBy("set_number").sum("n").collect())
    totals_array = F.lit(
        [float(totals.get(index, 1)) for index in range(len(languages))]
    ).cast("array<double>")

    frequency = F.col("n") / F.get(totals_array, "set_number")
    top_frequency = F.max(frequency).over(Window.partitionBy("hash"))
    threshold = F.greatest(
        top_frequency * MIN_SHARE_OF_TOP_FREQUENCY, F.lit(MIN_FREQUENCY)
    )
    filters = BitSlicedBloom.build(
        counts_df.withColumn("held", frequency >= threshold).filter("held"),
        len(languages),
        slots,
    )
    return LanguageModel(languages, filters, filters.false_positive_rates())


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, based only on that row's full text.

    Null texts and texts with no letters get ``und`` with score 0. Ties are broken alphabetically.
    Duplicate rows are preserved, and existing columns with the same names are overwritten.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_language(batch: pa.RecordBatch) -> ColumnBatch:
        return dict(
            zip(("lang_pred", "score"), broadcast_model.value.predict(batch["text"]))
        )

    schema = "lang_pred string, score double"
    return add_columns(
        documents,
        predict_language,
        schema,
        SCORING_SLICE_BYTES,
        text=valid_utf8_column(text_column),
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in slice_batches(batches, COUNTING_SLICE_BYTES):
        for language_index in batch["set_number"].unique():
            for hashes, invalid_indices in _hash_ngrams(
                _normalize_letters(
                    batch["text"].filter(pc.equal(batch["set_number"], language_index))
                )
            ):
                unique_hashes, counts = np.unique(
                    np.delete(hashes, invalid_indices), return_counts=True
                )
                yield {
                    "set_number": pa.repeat(language_index, len(counts)),
                    "hash": unique_hashes.view(np.int64),
                    "n": counts,
                }


def _normalize_letters(texts: pa.Array) -> Ragged:
    """Lowercase each text's letters, with a single 0 at each end and in place of each run of non-letters."""
    chars, _ = code_points(space_padded_bytes(texts))
    lowercased = _build_lowercase_table().take(chars.values)
    keep_mask = lowercased != 0
    keep_mask[1:] |= lowercased[:-1] != 0
    keep_mask[chars.bounds[:-1]] = True
    indices = np.flatnonzero(keep_mask)
    return Ragged(lowercased.take(indices), np.searchsorted(indices, chars.bounds))


def _hash_ngrams(letters: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash at every position and the indices that cross a text boundary."""
    size = len(letters.values)
    padded = np.pad(letters.values, (0, NGRAM_LENGTHS.stop)).astype(np.uint64)
    hashes = padded[:size]
    for length in NGRAM_LENGTHS:
        hashes = combine(hashes, padded[length - 1 : length - 1 + size])
        yield hashes, np.maximum(
            letters.bounds[1:, None] - np.arange(1, length), 0
        ).ravel()


@cache
def _build_lowercase_table() -> np.ndarray:
    characters = all_characters()
    table = np.zeros(len(characters), np.uint32)
    letters = np.flatnonzero(np.char.isalpha(characters))
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table
