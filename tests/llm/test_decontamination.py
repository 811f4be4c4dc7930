import pytest

from tallymill.llm.decontamination import find_contamination
from tallymill.llm.queries import benchmark_overlap
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_df,
    prose,
    read_table_rows,
    split_on_whitespace,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"

# The questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} walks {4} {6} to the market and meets {1} at the gate. After that {2} buys {5} ripe pears and gives "
    "half of them to {3} before the rain starts. How many {6} is the whole way there and back?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ada", "Ben", "Ada", "Ben", 3, 12, "miles")
SHORT_QUESTION = "which river flows through the old town"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (9, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "too short"),
    (4, None),
    (5, ""),
    (None, prose(5, 20)),
]

# Each case pairs a text with its expected (item_ids, reparameterised), or None if it is not contaminated.
CASES = {
    "verbatim": (f"{prose(1, 30)} {ORIGINAL_QUESTION} {prose(2, 30)}", ([1], False)),
    "in a very long text": (f"{prose(3, 150_000)} {ORIGINAL_QUESTION}", ([1], False)),
    "shouted and wrapped": (
        ORIGINAL_QUESTION.upper().replace(" ", "!!\n"),
        ([1], False),
    ),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Li Wei", "Noor", "Li Wei", "Noor", "2.5", "twenty two", "km"
        ),
        ([1], True),
    ),
    "after a heading": (
        "Question: " + QUESTION_TEMPLATE.format("Kim", "Sam", "Kim", "Sam", 4, 4, "km"),
        ([1], True),
    ),
    "half of it": (ORIGINAL_QUESTION[:90], ([1], False)),
    "two items": (f"{SHORT_QUESTION}? {ORIGINAL_QUESTION}", ([1, 2], False)),
    "an item without an id": (prose(5, 20), ([], False)),
    "four people for two": (
        QUESTION_TEMPLATE.format("Kim", "Noor", "Sam", "Uma", 4, 10, "km"),
        None,
    ),
    "one person for two": (
        QUESTION_TEMPLATE.format("Kim", "Kim", "Kim", "Kim", 4, 10, "km"),
        None,
    ),
    "a common phrase": (f"{prose(4, 9)} is the whole way there and back", None),
    "a tiny item": ("this is too short", None),
    "names and numbers": ("Ann 1 km Bob 2 km " * 30, None),
    "empty": ("", None),
    "null": (None, None),
}


@pytest.fixture(scope="module", params=["spark", "crowded_spark"])
def verdicts(request):
    spark = request.getfixturevalue(request.param)
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(CASES.values())]
    rows += [(0, CASES["verbatim"][0]), (None, SHORT_QUESTION)]
    documents_df = make_df(
        spark, f"{DOCUMENT_SCHEMA}, hash int, item_id int, contaminated int", rows
    )
    return find_contamination(
        documents_df,
        make_df(spark, BENCHMARK_SCHEMA, [*BENCHMARK_ITEMS, (6, "Cy 7 m Di 8 m " * 9)]),
    ).collect()


@pytest.mark.parametrize("case", CASES)
def test_detects_contamination_by_template_and_slot_values(verdicts, case):
    [row, *_] = [row for row in verdicts if row.doc_id == list(CASES).index(case)]
    assert ((row.item_ids, row.reparameterised) if row.contaminated else None) == CASES[
        case
    ][1]


def test_preserves_duplicate_rows_and_null_ids(verdicts):
    assert len(verdicts) == len(CASES) + 2
    assert [row.matched_words for row in verdicts if row.doc_id is None] == [7]


def test_empty_tables_flag_nothing(spark):
    assert (
        find_contamination(
            make_df(spark, DOCUMENT_SCHEMA, []),
            make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_df(spark, DOCUMENT_SCHEMA, [(1, ORIGINAL_QUESTION)]),
        make_df(spark, BENCHMARK_SCHEMA, []),
    )
    assert result_df.collect() == [(1, False, [], 0, False)]


def test_flags_sample_documents_with_13_gram_benchmark_overlap(spark, large_sample_dir):
    def extract_ngrams(text):
        words = split_on_whitespace((text or "").upper())
        return zip(*(words[start:] for start in range(13)))

    benchmark_ngrams = {
        ngram
        for item in read_table_rows(large_sample_dir, "benchmark")
        for ngram in extract_ngrams(item["text"])
    }
    documents = read_table_rows(large_sample_dir, "documents")
    expected_ids = {
        row["doc_id"]
        for row in documents
        if not benchmark_ngrams.isdisjoint(extract_ngrams(row["text"]))
    }
    assert {
        row.doc_id
        for row in benchmark_overlap(spark, large_sample_dir).collect()
        if row.contaminated
    } == expected_ids
