import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm.arrays import utf8_bytes, word_hashes
from tallymill.llm.recompression import long_symbols, top_interior_symbols
from tallymill.llm.substring_dedup import deduplicate_substrings
from tests.llm.support import DOCUMENT_SCHEMA, make_df, prose, split_on_whitespace


def dedup_by_brute_force(rows, window):
    def extract_ngrams(text):
        words = split_on_whitespace(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_ids.update(dict.fromkeys(extract_ngrams(text), doc_id))
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, len(removed_positions), tuple(
            word
            for position, word in enumerate(split_on_whitespace(text))
            if position not in removed_positions
        )


def generate_overlapping_texts(seed: int) -> list[str]:
    """Build texts from excerpts of a few sources, including repeated words, short cycles and a two-word vocabulary."""
    rng = Random(seed)
    sources = [
        prose(seed, 400).split(),
        ["a"] * 90,
        ["a", "b"] * 60,
        list("aabc") * 40,
        rng.choices("xy", k=300),
    ]

    def sample_excerpt():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([1, 5, 12, 13, 14, 49, 50, 300])]

    separators = [" ", " ", "\n", "\t \x0b"]
    return [
        "".join(
            word + rng.choice(separators)
            for _ in range(n % 6)
            for word in sample_excerpt()
        )
        for n in range(150)
    ]


@pytest.mark.parametrize("window", [2, 13, 50])
def test_identical_windows_have_same_top_symbol_at_same_offset(window):
    words = word_hashes(utf8_bytes(pa.array(generate_overlapping_texts(window))))
    starts = np.flatnonzero(words.window_starts(window))
    seen = {}
    for start, symbol_id, symbol_start, symbol_end in zip(
        starts, *top_interior_symbols(words, starts, window)
    ):
        signature = symbol_id, symbol_start - start, symbol_end - start
        assert start <= symbol_start < symbol_end <= start + window
        assert (
            seen.setdefault(words.values[start : start + window].tobytes(), signature)
            == signature
        )


def test_long_passage_shares_long_symbols_across_contexts():
    def get_symbol_ids(text):
        return set(long_symbols(word_hashes(utf8_bytes(pa.array([text]))), 52).names)

    passage = prose(0, 2_000)
    assert (
        len(
            get_symbol_ids(f"{prose(1, 7)} {passage}")
            & get_symbol_ids(f"{passage} {prose(2, 90)}")
        )
        > 20
    )
    assert not get_symbol_ids(passage) & get_symbol_ids(prose(3, 2_000))


@pytest.mark.parametrize("window", [3, 13, 50])
def test_deduplication_matches_brute_force_on_edge_case_rows(crowded_spark, window):
    texts = generate_overlapping_texts(window)
    long_text = prose(1, 120_000)
    rows = list(zip(Random(0).sample(range(-100, 100), len(texts)), texts))
    rows += [
        (200, None),
        (201, ""),
        (202, " \n"),
        (None, texts[5]),
        (None, None),
        rows[4],
        (rows[4][0], texts[11]),
    ]
    rows += [
        (2**63 - 1, f"x {long_text} é"),
        (-(2**63), long_text),
        (300, texts[17]),
        (301, texts[17].replace(" ", "\xa0")),
    ]
    result = deduplicate_substrings(
        make_df(crowded_spark, DOCUMENT_SCHEMA, rows), window
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_removed, tuple(split_on_whitespace(row.kept_text)))
        for row in result
    )
    assert actual == Counter(dedup_by_brute_force(rows, window))
    assert all(row.n_words == len(split_on_whitespace(row.text)) for row in result)
    assert all(row.kept_text == row.text for row in result if not row.n_removed)


def test_preserves_whitespace_and_handles_conflicting_columns(spark):
    texts = [
        "a b c",
        "one\n\na b c\ttwo  three\n",
        " end\na b c\n",
        "a b c",
        "d e f d e f",
    ]
    schema = f"{DOCUMENT_SCHEMA}, owner int, version int, `odd.name` int, N_WORDS int"
    result_df = deduplicate_substrings(
        make_df(spark, schema, [(n, text, 7, 8, 9, 0) for n, text in enumerate(texts)]),
        3,
    )
    rows = sorted(result_df.collect())
    assert [row.kept_text for row in rows] == [
        "a b c",
        "one\n\ntwo  three\n",
        " end",
        "",
        "d e f d e f",
    ]
    assert tuple(rows[1]) == (
        1,
        texts[1],
        7,
        8,
        9,
        "one\n\ntwo  three\n",
        6,
        3,
        [(1, 4)],
    )


def test_all_passes_reuse_one_document_shuffle(spark, sample_dir, capsys):
    result_df = deduplicate_substrings(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).select("doc_id", "n_removed")
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall("FileScan parquet", final_plan)) == 1


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(make_df(spark, DOCUMENT_SCHEMA, [])).collect() == []
