"""Format conversations of typed content parts as training text with a loss mask.

A visitor flattens each turn's parts in order. Text is escaped, while images, audio and documents are
replaced with placeholders whose URIs and expanded token counts are stored alongside the text.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, fields
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.bpe import broadcast_codec
from tallymill.llm.tables import quoted_column, valid_utf8_column
from tallymill.llm.tasks import ColumnBatch, map_batches, iter_rows, rows_to_batches
from tallymill.operators.lookup import lookup_join
from tallymill.sources.scratch import checkpoint

PARTS_SCHEMA = "array<struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"
SEGMENTS_SCHEMA = (
    "conv_id bigint, block bigint, part int, is_whole boolean, text string, n_turns bigint, "
    "loss_spans array<struct<start:int,end:int>>, "
    "attachments array<struct<kind:string,uri:string,turn:bigint,offset:int,tokens:bigint>>, n_tokens bigint"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formatting rules and token costs for turns and attachments.

    ``markers`` maps each role to its opening and closing turn markers. Any other role name is written
    between the first two ``named_markers``. A control string must not start with ``&``, and the first
    character of any control string must not appear at a later position in any of them. This prevents
    control strings from forming at the boundary between text and a marker.
    """

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    named_markers: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    placeholders: Mapping[str, str] = field(
        default_factory=lambda: {
            "image": "<|image|>",
            "audio": "<|audio|>",
            "document": "<|document|>",
        }
    )
    trained_roles: frozenset[str] = frozenset({"assistant"})
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def __post_init__(self):
        first_chars = {control[0] for control in self.controls}
        if "&" in first_chars or any(
            first_chars & set(control[1:]) for control in self.controls
        ):
            raise ValueError(
                "A text next to one of these control strings could form another"
            )

    @cached_property
    def controls(self) -> list[str]:
        all_markers = [
            *(marker for pair in self.markers.values() for marker in pair),
            *self.named_markers,
        ]
        return sorted({*all_markers, *self.placeholders.values()}, reverse=True)

    @cached_property
    def _any_control(self) -> str:
        return "|".join(map(re.escape, self.controls))

    def escape(self, text: str) -> str:
        """Replace the first character of each control string and each ``&#`` with a numeric character reference."""
        return re.sub(
            f"{self._any_control}|&#",
            lambda match: f"&#{ord(match[0][0])};{match[0][1:]}",
            text,
        )

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"&#([0-9]+);", lambda match: chr(int(match[1])), text)

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn, dropping placeholders."""
        role_by_opener = {opener: role for role, (opener, _) in self.markers.items()}
        role, texts = None, []
        pieces = re.split(f"({self._any_control})", formatted)
        for control, text in zip(pieces[1::2], map(self.unescape, pieces[2::2])):
            if role is None:
                role, texts = (
                    (role_by_opener[control], [text])
                    if control in role_by_opener
                    else (text, [])
                )
            elif (
                control == self.named_markers[1]
                or control in self.placeholders.values()
            ):
                texts.append(text)
            else:
                yield role, "".join(texts)
                role = None


@dataclass(frozen=True)
class Text:
    text: str | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document
PART_TYPES = {
    None: Text,
    "text": Text,
    "image": Image,
    "audio": Audio,
    "document": Document,
}


class Flattener:
    """Visitor that renders the turns of one segment as text."""

    def __init__(self, template: ChatTemplate):
        self.template = template
        self.chars = self.turns = self.fixed_tokens = 0
        self.written: list[str] = []
        self.prose: list[str] = []
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple] = []
        self._pending: list[str] = []
        self._turn: int | None = None
        self._is_trained = False

    def add_turn(self, turn: int | None, role: str, parts: Iterable[Part]) -> None:
        self._turn, self._is_trained = turn, role in self.template.trained_roles
        if role not in self.template.markers:
            self._write_control(self.template.named_markers[0])
            self._write_prose(role)
        opener, closer = self.template.markers.get(
            role, self.template.named_markers[1:]
        )
        self._write_control(opener)
        for part in parts:
            part.accept(self)
        self._write_control(closer)
        self.turns += 1

    def visit_text(self, part: Text) -> None:
        # Buffer adjacent text parts and escape them together, since a control string could span them.
        self._pending.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        n_cols, n_rows = (
            _ceil_units((side or 0) / self.template.patch_pixels)
            for side in (part.width, part.height)
        )
        self._attach("image", part.uri, n_cols * n_rows)

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio",
            part.uri,
            _ceil_units((part.seconds or 0) * self.template.tokens_per_second),
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            _ceil_units(part.pages or 0) * self.template.tokens_per_page,
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        placeholder = self.template.placeholders[kind]
        self._write_control(placeholder, n_tokens)
        self.attachments.append(
            (kind, uri, self._turn, self.chars - len(placeholder), n_tokens)
        )

    def _write_control(self, control: str, n_tokens: int = 1) -> None:
        start = self.chars
        self._write_prose("".join(self._pending))
        self._pending.clear()
        if self._is_trained and self.chars > start:
            self.loss_spans.append((start, self.chars))
        self.written.append(control)
        self.chars += len(control)
        self.fixed_tokens += n_tokens

    def _write_prose(self, text: str) -> None:
        if escaped := self.template.escape(text):
            self.written.append(escaped)
            self.prose.append(escaped)
            self.chars += len(escaped)


def text_parts(text_column: str = "text") -> Column:
    """Build the ``parts`` array for a text-only turn."""
    return F.array(
        F.struct(
            F.lit("text").alias("type"), valid_utf8_column(text_column).alias("text")
        )
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    ranks_path: str | None = None,
    block_turns: int = 256,
    segment_chars: int = 1_000_000,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    The structs in ``parts`` may have a subset of the fields in ``PARTS_SCHEMA``.

    Returns segments of complete turns; ordering them by ``block`` and ``part`` reconstructs the
    conversation. A typical conversation fits in one segment, flagged ``is_whole``. Longer ones are
    partitioned into blocks of ``block_turns`` turn numbers and split again whenever a segment reaches
    ``segment_chars`` characters. Each segment has ``text``, ``n_turns``, ``loss_spans`` (half-open
    character ranges of text from trained roles), ``attachments`` in placeholder order, and ``n_tokens``
    (the text tokens, plus one per marker, plus the expanded token counts of the placeholders).

    Null turn numbers sort last, ties are broken by role and parts, and duplicate rows are kept. Rows
    with a null ``conv_id`` form one conversation. A null role, text or parts array is treated as empty.
    A part with no type is treated as text, and one with an unknown type as a document. A missing or
    invalid size counts as one patch, token or page. Other columns are ignored.
    """
    codec = broadcast_codec(turns.sparkSession, ranks_path)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for columns in rows_to_batches(
            _format_segments(iter_rows(batches), template, segment_chars)
        ):
            prose = pa.array(columns["prose"], pa.list_(pa.large_string()))
            token_offsets = codec.value.encode(prose.flatten()).ids_by_text().bounds
            yield columns | {
                "n_tokens": np.diff(token_offsets[prose.offsets.to_numpy()])
                + columns["fixed_tokens"]
            }

    df = turns.select(
        quoted_column("conv_id").cast("bigint").alias("conv_id"),
        quoted_column("turn").cast("bigint").alias("turn"),
        F.coalesce(valid_utf8_column("role"), F.lit("")).alias("role"),
        "parts",
    ).withColumn(
        "block", F.coalesce(F.expr(f"turn DIV {block_turns}"), F.lit(2**63 - 1))
    )
    multi_block = (
        df.groupBy("conv_id")
        .agg((F.min("block") < F.max("block")).alias("is_spread"))
        .filter("is_spread")
    )
    df = lookup_join(df, checkpoint(multi_block), "conv_id")
    sort_keys = "conv_id", "block", F.asc_nulls_last("turn"), "role", "parts"
    return map_batches(
        df.repartition("conv_id", "block").sortWithinPartitions(*sort_keys),
        format_partition,
        SEGMENTS_SCHEMA,
    )


def _format_segments(
    turns: Iterable[dict], template: ChatTemplate, segment_chars: int
) -> Iterator[dict]:
    for (conv_id, block), rows in groupby(turns, itemgetter("conv_id", "block")):
        for index, row in enumerate(rows):
            flattener = Flattener(template)
            may_be_whole = conv_id is not None and not (index or row["is_spread"])
            while row:
                flattener.add_turn(
                    row["turn"],
                    row["role"],
                    map(_parse_part, filter(None, row["parts"] or [])),
                )
                row = flattener.chars < segment_chars and next(rows, None)
            yield {
                "conv_id": conv_id,
                "block": block,
                "part": index,
                "is_whole": may_be_whole and flattener.chars < segment_chars,
                "text": "".join(flattener.written),
                "n_turns": flattener.turns,
                "loss_spans": flattener.loss_spans,
                "attachments": flattener.attachments,
                "prose": flattener.prose,
                "fixed_tokens": flattener.fixed_tokens,
            }


def _parse_part(part: dict) -> Part:
    part_cls = PART_TYPES.get(part.get("type"), Document)
    return part_cls(*(part.get(part_field.name) for part_field in fields(part_cls)))


def _ceil_units(amount: float) -> int:
    return math.ceil(amount) if 0 < amount < 2**31 else 1
