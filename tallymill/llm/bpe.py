"""Byte-level BPE encoding and decoding from a ranks file, with tiktoken-compatible token IDs."""

import base64
import heapq
import os
from functools import cache, cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.arrays import Ragged, lengths_to_offsets, code_points, utf8_bytes
from tallymill.llm.pre_tokens import character_kinds, find_piece_starts
from tallymill.llm.tables import quoted_column, valid_utf8_column
from tallymill.llm.tasks import ColumnBatch, add_columns

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

TOKEN_ID_DTYPE = np.dtype("<i4")
NO_TOKEN = np.iinfo(TOKEN_ID_DTYPE).max
SHORT_PIECE_BYTES = 64
CACHED_PIECES = 300_000
ENCODING_SLICE_BYTES = 1024 * 1024


class Pieces(NamedTuple):
    """Encoded pieces of a text batch. ``chars`` holds piece lengths per text; ``tokens`` holds IDs per piece."""

    chars: Ragged
    tokens: Ragged

    def ids_by_text(self) -> Ragged:
        return Ragged(self.tokens.values, self.tokens.bounds[self.chars.bounds])


class Codec:
    """Vectorized BPE encoder and decoder. Each process keeps a bounded cache of merged pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._kind_of_point = character_kinds()
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int64
        )
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        # get_indexer returns -1 for an unknown pair, which selects the trailing NO_TOKEN sentinel.
        self._pairs = pd.Index(list(pairs), np.int64)
        self._pair_ranks = np.array([*pairs.values(), NO_TOKEN])

    def encode(self, texts: pa.Array) -> Pieces:
        data = utf8_bytes(texts)
        codepoints, byte_offsets = code_points(data)
        starts = find_piece_starts(codepoints, self._kind_of_point)
        piece_bounds = np.append(starts.values, len(codepoints.values))
        pieces = (
            Ragged(data.values, byte_offsets[piece_bounds])
            .to_binary()
            .dictionary_encode()
        )
        id_bytes, byte_bounds = utf8_bytes(
            self._ids_of_pieces(pieces.dictionary).take(pieces.indices)
        )
        tokens = Ragged(
            id_bytes.view(TOKEN_ID_DTYPE), byte_bounds // TOKEN_ID_DTYPE.itemsize
        )
        return Pieces(Ragged(np.diff(piece_bounds), starts.bounds), tokens)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token IDs to bytes, skipping out-of-vocabulary IDs."""
        data, token_bounds = utf8_bytes(
            self._tokens.take(np.clip(ids.values, -1, len(self._tokens) - 2) + 1)
        )
        return Ragged(data, token_bounds[ids.bounds]).to_binary()

    def byte_offsets(self, ids: Ragged) -> Ragged:
        """Return the starting byte offset of each token within its text."""
        starts = lengths_to_offsets(
            pc.binary_length(self._tokens).to_numpy()[1:].take(ids.values)
        )
        return Ragged(
            (starts[:-1] - np.repeat(starts[ids.bounds[:-1]], ids.lengths)).astype(
                np.int32
            ),
            ids.bounds,
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Lookup table of token bytes for IDs from -1 to one past the maximum ID."""
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank, b"") for rank in range(-1, max(tokens_by_id) + 2)],
            pa.large_binary(),
        )

    @cached_property
    def _whole_tokens(self) -> dict[bytes, bytes]:
        return {
            token: rank.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
            for token, rank in self._ranks.items()
        }

    @cached_property
    def _cache(self) -> dict[bytes, bytes]:
        return dict(self._whole_tokens)

    def _ids_of_pieces(self, uniques: pa.Array) -> pa.Array:
        """Return each unique piece's token IDs packed as bytes. Short pieces are merged in a batch and cached."""
        if len(self._cache) > len(self._ranks) + CACHED_PIECES:
            self._cache = dict(self._whole_tokens)
        pieces = uniques.to_numpy(zero_copy_only=False)
        ids = np.array(list(map(self._cache.get, pieces)), object)
        is_uncached = ~ids.astype(bool)
        is_short = pc.binary_length(uniques).to_numpy() <= SHORT_PIECE_BYTES
        batch = np.flatnonzero(is_uncached & is_short)
        ids[batch] = (
            self._merge_together(utf8_bytes(uniques.take(batch)))
            .to_binary()
            .to_numpy(zero_copy_only=False)
        )
        self._cache.update(zip(pieces[batch], ids[batch]))
        for index in np.flatnonzero(is_uncached & ~is_short):
            ids[index] = np.array(
                self._merge_alone(pieces[index]), TOKEN_ID_DTYPE
            ).tobytes()
        return pa.array(ids, pa.large_binary())

    def _merge_together(self, pieces: Ragged) -> Ragged:
        """Merge each piece's lowest-rank pair per iteration. Pieces share one linked list, separated by sentinels."""
        ids = np.insert(self._byte_ids.take(pieces.values), pieces.bounds, NO_TOKEN)
        sentinel_indices = pieces.bounds + np.arange(len(pieces.bounds))
        indices = np.arange(len(ids))
        prev_index = indices - 1
        next_index = indices + 1
        is_token = ids != NO_TOKEN
        # Pack rank into the high bits and index into the low bits, so the minimum is the leftmost lowest-rank pair.
        merges = np.full(len(ids), NO_TOKEN << 32)
        active_starts = sentinel_indices[:-1]
        changed = indices[:-1]
        while len(active_starts):
            pairs = ids[changed] << 32 | ids[next_index[changed]]
            merges[changed] = (
                self._pair_ranks[self._pairs.get_indexer(pairs)] << 32 | changed
            )
            best_merges = np.minimum.reduceat(merges, active_starts)
            can_merge = best_merges < NO_TOKEN << 32
            active_starts = active_starts[can_merge]
            left = best_merges[can_merge] & 0xFFFFFFFF
            right = next_index[left]
            ids[left], merges[right], is_token[right] = (
                best_merges[can_merge] >> 32,
                NO_TOKEN << 32,
                False,
            )
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            changed = np.concatenate([prev_index[left], left])
        return Ragged(
            ids[is_token].astype(TOKEN_ID_DTYPE), np.cumsum(is_token)[sentinel_indices]
        )

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a single piece, using a heap to avoid quadratic time on long pieces."""
        next_index = list(range(1, len(piece) + 2))
        prev_index = list(range(-1, len(piece)))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int, end: int) -> None:
            if (
                start >= 0
                and end <= len(piece)
                and (rank := self._ranks.get(piece[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, end))

        for start in range(len(piece) - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (middle := next_index[start]) and next_index[middle] == end:
                next_index[start], next_index[middle], prev_index[end] = end, 0, start
                push_candidate(prev_index[start], end)
                push_candidate(start, next_index[end])
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(next_index[:-1])
            if end
        ]


@cache
def load_codec(ranks_path: str) -> Codec:
    """Load a codec from a file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    return Codec(
        {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    )


def default_ranks_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Name a file of ranks, or set TOKENIZER_DIR to the folder of {DEFAULT_RANKS_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)


def broadcast_codec(spark: SparkSession, ranks_path: str | None) -> Broadcast:
    """Broadcast the codec so that only the driver needs the ranks file."""
    return spark.sparkContext.broadcast(load_codec(ranks_path or default_ranks_path()))


def encode_texts(
    documents: DataFrame,
    ranks_path: str | None = None,
    offsets: bool = True,
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row's full text without special tokens, adding ``token_ids`` and ``n_tokens``.

    ``offsets`` adds ``token_offsets``, the starting byte offset of each token, for mapping token
    spans back to the text. ``round_trip`` adds ``decoded``, the same bytes that
    :func:`decode_tokens` would return, without serializing the IDs to Python a second time.
    Null or empty text yields no tokens, and merge ties go to the leftmost pair. Duplicate rows
    are preserved, and existing columns with the same names are overwritten.
    """
    codec = broadcast_codec(documents.sparkSession, ranks_path)

    def encode_batch(batch: pa.RecordBatch) -> ColumnBatch:
        ids = codec.value.encode(batch["text"]).ids_by_text()
        columns = {"token_ids": ids.to_lists(), "n_tokens": ids.lengths}
        if offsets:
            columns["token_offsets"] = codec.value.byte_offsets(ids).to_lists()
        if round_trip:
            columns["decoded"] = codec.value.decode(ids)
        return columns

    schema = "token_ids array<int>, n_tokens bigint"
    schema += ", token_offsets array<int>" * offsets + ", decoded binary" * round_trip
    return add_columns(
        documents,
        encode_batch,
        schema,
        ENCODING_SLICE_BYTES,
        text=valid_utf8_column(text_column),
    )


def decode_tokens(
    rows: DataFrame, ranks_path: str | None = None, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each row's token IDs into a binary ``decoded`` column, which may contain partial characters.

    Null lists, null IDs and out-of-vocabulary IDs produce no bytes. Duplicate rows are preserved,
    and an existing ``decoded`` column is overwritten.
    """
    codec = broadcast_codec(rows.sparkSession, ranks_path)

    def decode_batch(batch: pa.RecordBatch) -> ColumnBatch:
        return {"decoded": codec.value.decode(Ragged.of_lists(batch["ids"]))}

    return add_columns(
        rows,
        decode_batch,
        "decoded binary",
        ids=F.array_compact(quoted_column(ids_column)),
    )
