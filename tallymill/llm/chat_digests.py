"""Compute digests of formatted conversations to verify that formatting is lossless and the loss mask is correct."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallymill.llm.chat import ChatTemplate
from tallymill.llm.tasks import ColumnBatch, map_batches, iter_rows, rows_to_batches

DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_tokens bigint"
)
SEGMENT_INPUT_SCHEMA = "block bigint, part int, is_whole boolean, text string, loss_spans array<struct<start:int,end:int>>"


def conversation_digests(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one digest row per conversation, computed from the text and loss spans of its segments.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` are the hash and length of the unescaped text within the loss spans.

    Segments must be hashed in order. Conversations flagged ``is_whole`` are hashed before the shuffle.
    The segments of a longer one are streamed through a single task, which never holds them all in memory.
    """
    combined_schema = f"{DIGESTS_SCHEMA}, {SEGMENT_INPUT_SCHEMA}"
    null_row = dict.fromkeys(StructType.fromDDL(combined_schema).names)

    def build_digest(first: dict, rest: Iterable[dict] = ()) -> dict:
        return (
            null_row
            | {"conv_id": first["conv_id"], "is_whole": True}
            | _digest_conversation(chain([first], rest), template)
        )

    def digest_single_segment(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnBatch]:
        return rows_to_batches(
            build_digest(row) if row["is_whole"] else null_row | row
            for row in iter_rows(batches)
        )

    def digest_remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        conversations = (
            (next(rows), rows)
            for _, rows in groupby(iter_rows(batches), itemgetter("conv_id"))
        )
        return rows_to_batches(
            first if first["is_whole"] else build_digest(first, rest)
            for first, rest in conversations
        )

    shuffled = map_batches(
        segments.drop("attachments"), digest_single_segment, combined_schema
    ).repartition("conv_id")
    return map_batches(
        shuffled.sortWithinPartitions("conv_id", "block", "part"),
        digest_remaining,
        DIGESTS_SCHEMA,
    )


def _digest_conversation(segments: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0)
    for segment in segments:
        counts["formatted_chars"] += len(segment["text"])
        counts["n_tokens"] += segment["n_tokens"]
        for role, text in template.read_turns(segment["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = template.unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
