from random import Random

import numpy as np
from pyspark.sql import functions as F

from tallymill.llm.token_counts import TokenTree, apply_edits, count_tokens
from tests.llm.support import DOCUMENT_SCHEMA, make_df, prose, yardstick_encoding

EDITS_TYPE = "array<struct<start:bigint,end:bigint,replacement:string>>"
EDGE_CASE_FRAGMENTS = [*"''''    strevlmd1\n!é中", "'ll", "'re", "word", "\U0001f600"]


def count_reference_tokens(text):
    return len(yardstick_encoding().encode_ordinary(text or ""))


def test_incremental_counts_match_full_encoding_after_each_edit_batch(spark):
    rng = Random(0)

    def generate_text(length):
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=length))

    def generate_edit_history():
        versions = [generate_text(rng.choice([0, 3, 60, 400]))]
        edit_batches = []
        for _ in range(3):
            starts = sorted(
                rng.choices(range(len(versions[-1]) + 1), k=rng.randrange(6))
            )
            ends = [
                min(start + rng.choice([0, 1, 2, 150]), limit)
                for start, limit in zip(starts, [*starts[1:], 10**6])
            ]
            edit_batches.append(
                [
                    (start, end, generate_text(rng.choice([0, 1, 1, 2, 300])))
                    for start, end in zip(starts, ends)
                ]
            )
            text = versions[-1]
            for start, end, replacement in reversed(edit_batches[-1]):
                text = text[:start] + replacement + text[min(end, len(versions[-1])) :]
            versions.append(text)
        return versions[0], edit_batches, versions[1:]

    documents_df = make_df(
        spark,
        f"text string, waves array<{EDITS_TYPE}>, versions array<string>",
        [generate_edit_history() for _ in range(3_000)],
    )
    edited_df = count_tokens(documents_df).withColumn(
        "seen", F.array(F.struct("text", "n_tokens"))
    )
    for batch_index in range(3):
        edited_df = apply_edits(
            edited_df.withColumn("edits", F.col("waves")[batch_index])
        )
        edited_df = edited_df.withColumn(
            "seen", F.array_append("seen", F.struct("text", "n_tokens"))
        )
    for row in edited_df.collect():
        assert [step.text for step in row.seen[1:]] == row.versions
        assert [step.n_tokens for step in row.seen] == [
            count_reference_tokens(step.text) for step in row.seen
        ]
        sums = TokenTree.of_bytes(row.token_tree).sums
        assert np.array_equal(
            sums[1 : len(sums) // 2], sums[2::2] + sums[3::2]
        ) and sums[1, 0] == len(row.text)


def test_editing_long_text_reencodes_only_nearby_characters(spark):
    text = prose(0, 200_000)
    documents_df = make_df(
        spark,
        f"{DOCUMENT_SCHEMA}, edits {EDITS_TYPE}",
        [(1, text, [(700_000, 700_003, " new ")])],
    )
    row = apply_edits(count_tokens(documents_df)).first()
    assert (
        row.n_tokens == count_reference_tokens(f"{text[:700_000]} new {text[700_003:]}")
        and row.reencoded_chars < 400
    )


def test_handles_edge_case_edits_rows_and_conflicting_columns(spark):
    cases = [
        (None, None, None),
        (None, [(0, 0, "new")], "new"),
        ("", [], ""),
        ("abc", [None, (None, 2, "x")], "abc"),
        ("abc", [(1, None, "x"), (1, None, "y")], "axybc"),
        ("abc", [(1, None, "x"), (1, None, "y")], "axybc"),
        ("abc", [(9, 12, "!"), (-4, 1, None)], "bc!"),
        ("abcdef", [(2, 5, "Y"), (0, 4, "X")], "XYf"),
        ("abc", [(0, 3, "")], ""),
    ]
    documents_df = make_df(
        spark,
        f"text string, edits {EDITS_TYPE}, wanted string, tree int, n_tokens string",
        cases,
    )
    rows = apply_edits(count_tokens(documents_df)).collect()
    assert [(row.text, row.n_tokens) for row in rows] == [
        (expected, count_reference_tokens(expected)) for *_, expected in cases
    ]


def test_rebuilds_missing_or_stale_token_tree(spark):
    counted_df = count_tokens(
        make_df(
            spark,
            f"{DOCUMENT_SCHEMA}, edits {EDITS_TYPE}",
            [(1, "old"), (2, "old", [(0, 1, "A")])],
        )
    )
    column_overrides = {
        "text": F.lit("another text"),
        "token_tree": F.when(F.col("doc_id") == 1, F.col("token_tree")),
    }
    rows = apply_edits(counted_df.withColumns(column_overrides)).collect()
    assert [(row.n_tokens, row.reencoded_chars) for row in rows] == [
        (count_reference_tokens(row.text), 12) for row in rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_edits(
            count_tokens(make_df(spark, f"{DOCUMENT_SCHEMA}, edits {EDITS_TYPE}", []))
        ).collect()
        == []
    )
