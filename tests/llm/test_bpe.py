import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import bpe
from tallymill.llm.bpe import (
    decode_tokens,
    default_ranks_path,
    encode_texts,
    load_codec,
)
from tallymill.llm.queries import token_digests
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_df,
    prose,
    read_table_rows,
    yardstick_encoding,
)

EDGE_CASE_FRAGMENTS = [
    *"''  strevlmdS1\n\t!é中\xa0\x1c\x85²\0",
    "'ll",
    "'re",
    "ab" * 40,
    "\U0001f600",
    "<|endoftext|>",
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map(
    "".join
)


def assert_encodes_like_tiktoken(texts, ranks_path=None):
    codec = load_codec(ranks_path or default_ranks_path())
    token_ids = codec.encode(pa.array(texts, pa.string())).ids_by_text()
    assert [row.tolist() for row in token_ids.rows()] == list(
        map(yardstick_encoding(ranks_path).encode_ordinary, texts)
    )
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(edge_case_texts | st.text(), max_size=20))
def test_arbitrary_text_matches_tiktoken_and_round_trips(texts):
    assert_encodes_like_tiktoken(texts)


def test_encoding_matches_tiktoken_for_first_two_unicode_planes():
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    assert_encodes_like_tiktoken(
        ["'s".join(characters[start::64]) for start in range(64)]
    )


def test_encoding_matches_tiktoken_with_alternate_vocabulary_and_full_cache(
    monkeypatch,
):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 10)
    alternate_ranks_path = str(
        Path(default_ranks_path()).with_name("byte_bpe_50k.tiktoken")
    )
    for seed in range(3):
        assert_encodes_like_tiktoken([prose(seed, 500)], alternate_ranks_path)


def test_edge_case_rows_round_trip_with_correct_offsets(spark):
    texts = [
        None,
        "",
        "it's größer",
        "it's größer",
        "a" * 200_000,
        " " * 5_001,
        prose(0, 250_000),
    ]
    documents_df = make_df(
        spark,
        f"{DOCUMENT_SCHEMA}, n_tokens string, ids int",
        [(None, text, "old", 5) for text in texts],
    )
    rows = decode_tokens(encode_texts(documents_df)).collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        text_bytes = (row.text or "").encode()
        assert row.token_ids == yardstick_encoding().encode_ordinary(row.text or "")
        assert (row.n_tokens, row.ids, row.decoded) == (
            len(row.token_ids),
            5,
            text_bytes,
        )
        token_bytes = [
            text_bytes[start:end]
            for start, end in zip(row.token_offsets, [*row.token_offsets[1:], None])
        ]
        assert token_bytes == yardstick_encoding().decode_tokens_bytes(row.token_ids)


def test_decode_skips_null_and_unknown_token_ids(spark):
    [valid_id] = yardstick_encoding().encode_ordinary("a")
    tokens_df = make_df(
        spark, "token_ids array<int>", [(None,), ([],), ([-5, valid_id, None, 10**9],)]
    )
    assert [row.decoded for row in decode_tokens(tokens_df).collect()] == [
        b"",
        b"",
        b"a",
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_utf8_df = spark.range(1).selectExpr("cast(X'61FF62' AS string) AS text")
    assert (
        encode_texts(invalid_utf8_df, round_trip=True).select("decoded").first()[0]
        == "a\ufffdb".encode()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_tokens(encode_texts(make_df(spark, DOCUMENT_SCHEMA, []))).collect() == []
    )


def test_missing_vocabulary_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        default_ranks_path()


def test_sample_token_digests_match_tiktoken(spark, sample_dir):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        token_ids = yardstick_encoding().encode_ordinary(row["text"] or "")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), row["text"] or "")
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert sorted(token_digests(spark, sample_dir).collect()) == sorted(expected)
