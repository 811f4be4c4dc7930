"""Helpers for small corpus tables, plus reference implementations. All text in these tests is synthetic."""

import base64
import re
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.llm.bpe import default_ranks_path

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def make_df(spark, schema: str, rows):
    """Create a DataFrame from tuples, padding missing trailing values with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table if len(table) else [], schema)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    """Generate text from random pseudo-words. Different seeds are unlikely to share a word 5-gram."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


@cache
def yardstick_encoding(ranks_path: str | None = None) -> tiktoken.Encoding:
    lines = Path(ranks_path or default_ranks_path()).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "yardstick", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
