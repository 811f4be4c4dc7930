"""Incremental token counting that handles edits without re-encoding whole texts.

Each document has a segment tree whose leaves are runs of pre-tokens and whose nodes sum their
character and token counts. An edit locates the affected leaves by character offset, re-encodes only
those, and updates their ancestors. The tree is stored in a binary column alongside the text.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.arrays import Ragged
from tallymill.llm.bpe import ENCODING_SLICE_BYTES, Codec, broadcast_codec
from tallymill.llm.pre_tokens import LOOK_AHEAD, LOOK_BEHIND
from tallymill.llm.tables import quoted_column, valid_utf8_column
from tallymill.llm.tasks import ColumnBatch, add_columns

PIECES_PER_LEAF = 16
MAX_PIECES_PER_LEAF = 64
CHARS, TOKENS = 0, 1
SUM_DTYPE = np.dtype("<i4")


class TokenTree:
    """An array-backed segment tree of sums. The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.first_leaf = len(sums) // 2

    @classmethod
    def of_leaves(cls, leaves: np.ndarray) -> "TokenTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * width, 2), SUM_DTYPE)
        sums[width : width + len(leaves)] = leaves
        while width := width // 2:
            np.add(
                sums[2 * width : 4 * width : 2],
                sums[2 * width + 1 : 4 * width : 2],
                out=sums[width : 2 * width],
            )
        return cls(sums)

    @classmethod
    def of_bytes(cls, data: bytes) -> "TokenTree":
        return cls(np.frombuffer(data, SUM_DTYPE).reshape(-1, 2).copy())

    def total(self, metric: int) -> int:
        return self.sums.item(1, metric)

    def leaf_at(self, offset: int) -> tuple[int, int, int]:
        """Return the leaf containing a character offset, or the nearest leaf, with its start and end offsets."""
        offset = max(min(offset, self.total(CHARS) - 1), 0)
        node = 1
        start = 0
        while node < self.first_leaf:
            node *= 2
            if offset >= start + (left_chars := self.sums.item(node, CHARS)):
                node, start = node + 1, start + left_chars
        return node, start, start + self.sums.item(node, CHARS)

    def with_pieces(self, updates: list[tuple[range, np.ndarray]]) -> "TokenTree":
        """Distribute new pieces over ascending leaf ranges in place, or build a new tree if a leaf would overflow."""
        if all(
            len(pieces) <= MAX_PIECES_PER_LEAF * len(leaves)
            for leaves, pieces in updates
        ):
            for leaves, pieces in updates:
                self._refill(leaves, pieces)
            return self
        parts, cursor = [], self.first_leaf
        for leaves, pieces in updates:
            parts += [
                self.sums[cursor : leaves.start],
                _leaf_sums(pieces, PIECES_PER_LEAF),
            ]
            cursor = leaves.stop
        leaf_sums = np.concatenate([*parts, self.sums[cursor:]])
        return TokenTree.of_leaves(leaf_sums[leaf_sums[:, CHARS] > 0])

    def _refill(self, leaves: range, pieces: np.ndarray) -> None:
        start, end = leaves.start, leaves.stop
        leaf_sums = _leaf_sums(pieces, len(pieces) // len(leaves) + 1)
        self.sums[start:end] = 0
        self.sums[start : start + len(leaf_sums)] = leaf_sums
        while start > 1:
            start, end = start // 2, (end + 1) // 2
            self.sums[start:end] = (
                self.sums[2 * start : 2 * end : 2]
                + self.sums[2 * start + 1 : 2 * end : 2]
            )


@dataclass
class _DirtyRegion:
    """A range of leaves affected by edits, and the character span they cover in the edited text."""

    leaves: range
    start: int
    end: int


def count_tokens(
    documents: DataFrame, ranks_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` column required by :func:`apply_edits`.

    Null or empty text has zero tokens. Duplicate rows are kept, and existing columns with these names are replaced.
    """
    codec = broadcast_codec(documents.sparkSession, ranks_path)

    def build_trees(batch: pa.RecordBatch) -> ColumnBatch:
        trees = [
            TokenTree.of_leaves(_leaf_sums(pieces, PIECES_PER_LEAF))
            for pieces in _measure_pieces(codec.value, batch["text"])
        ]
        return _tree_columns(trees)

    schema = "n_tokens bigint, token_tree binary"
    return add_columns(
        documents,
        build_trees,
        schema,
        ENCODING_SLICE_BYTES,
        text=valid_utf8_column(text_column),
    )


def apply_edits(
    documents: DataFrame,
    ranks_path: str | None = None,
    edits_column: str = "edits",
    text_column: str = "text",
) -> DataFrame:
    """Edit the output of :func:`count_tokens`, or of an earlier call, and update ``n_tokens`` and ``token_tree``.

    Edits are structs of ``start``, ``end`` and ``replacement``. Ranges are half-open character offsets
    into the original text and are clamped to its bounds. Edits are applied by start offset, with ties
    in list order. Where two overlap, the overlap is trimmed from the later one's range.

    A null list, edit or start is a no-op, a null end inserts, a null replacement deletes, and null text
    is treated as empty when edited. ``reencoded_chars`` counts the re-encoded characters, which is the
    whole text if the tree is null or was built for a text of a different length. Duplicate rows are
    kept, and output columns replace existing ones with the same names.
    """
    codec = broadcast_codec(documents.sparkSession, ranks_path)

    def update_trees(batch: pa.RecordBatch) -> ColumnBatch:
        rows = zip(*(batch[name].to_pylist() for name in ("text", "tree", "edits")))
        texts, trees, regions_by_row = zip(*(_apply_text_edits(*row) for row in rows))
        excerpts = [
            text[region.start : region.end + LOOK_AHEAD]
            for text, regions in zip(texts, regions_by_row)
            for region in regions
        ]
        pieces = iter(
            _measure_pieces(codec.value, pa.array(excerpts, pa.large_string()))
        )
        trees = [
            tree.with_pieces(
                [
                    (
                        region.leaves,
                        _truncate_pieces(next(pieces), region.end - region.start),
                    )
                    for region in regions
                ]
            )
            for tree, regions in zip(trees, regions_by_row)
        ]
        reencoded_chars = [
            sum(region.end - region.start for region in regions)
            for regions in regions_by_row
        ]
        return {
            text_column: list(texts),
            **_tree_columns(trees),
            "reencoded_chars": reencoded_chars,
        }

    schema = f"`{text_column}` string, n_tokens bigint, token_tree binary, reencoded_chars bigint"
    inputs = {
        "text": valid_utf8_column(text_column),
        "tree": quoted_column("token_tree"),
        "edits": quoted_column(edits_column),
    }
    return add_columns(documents, update_trees, schema, ENCODING_SLICE_BYTES, **inputs)


def _apply_text_edits(
    text: str | None, tree_bytes: bytes | None, edits: list | None
) -> tuple[str | None, TokenTree, list[_DirtyRegion]]:
    """Return the edited text, its not yet updated tree, and the dirty regions that need re-encoding."""
    old_text = text or ""
    tree = tree_bytes and TokenTree.of_bytes(tree_bytes)
    regions: list[_DirtyRegion] = []
    if not tree or tree.total(CHARS) != len(old_text):
        tree = TokenTree.of_leaves(np.array([[len(old_text), 0]]))
        regions += [_DirtyRegion(range(1, 2), 0, len(old_text))] * bool(old_text)

    parts, cursor, length_delta = [], 0, 0
    valid_edits = (edit for edit in edits or [] if edit and edit["start"] is not None)
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], cursor), len(old_text))
        end = min(max(edit["end"] or 0, start), len(old_text))
        replacement = edit["replacement"] or ""
        first_leaf, region_start, _ = tree.leaf_at(start - LOOK_AHEAD - 1)
        last_leaf, _, region_end = tree.leaf_at(end + LOOK_BEHIND)
        if not regions or first_leaf >= regions[-1].leaves.stop:
            regions.append(
                _DirtyRegion(
                    range(first_leaf, first_leaf), region_start + length_delta, 0
                )
            )
        parts += [old_text[cursor:start], replacement]
        cursor = end
        length_delta = length_delta + len(replacement) - (end - start)
        regions[-1].leaves, regions[-1].end = (
            range(regions[-1].leaves.start, last_leaf + 1),
            region_end + length_delta,
        )
    return "".join([*parts, old_text[cursor:]]) if parts else text, tree, regions


def _measure_pieces(codec: Codec, texts: pa.Array) -> Iterable[np.ndarray]:
    """Return the character and token count of every pre-token, as one array per text."""
    char_counts, tokens = codec.encode(texts)
    return Ragged(
        np.column_stack([char_counts.values, tokens.lengths]), char_counts.bounds
    ).rows()


def _truncate_pieces(pieces: np.ndarray, max_chars: int) -> np.ndarray:
    return pieces[: pieces[:, CHARS].cumsum().searchsorted(max_chars, "right")]


def _leaf_sums(pieces: np.ndarray, pieces_per_leaf: int) -> np.ndarray:
    return np.add.reduceat(pieces, np.arange(0, len(pieces), pieces_per_leaf))


def _tree_columns(trees: list[TokenTree]) -> ColumnBatch:
    return {
        "n_tokens": [tree.total(TOKENS) for tree in trees],
        "token_tree": [tree.sums.tobytes() for tree in trees],
    }
