from itertools import combinations
from random import Random

import pytest

from tallymill.llm import jaccard_join
from tallymill.llm.jaccard_join import near_duplicate_components, similar_pairs
from tests.llm.support import DOCUMENT_SCHEMA, make_df, prose, split_on_whitespace


def build_shingle_sets(rows, width):
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_on_whitespace((text or "").encode().lower().decode())
        shingle_sets[doc_id] = {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
    return shingle_sets


def components_by_brute_force(rows, width, percent):
    shingle_sets = build_shingle_sets(rows, width)
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: min_id if label == max_id else label
                for doc_id, label in component_ids.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate near-duplicates by making small edits to earlier texts, so many pairs are near the Jaccard threshold."""
    rng = Random(seed)
    texts = [prose(size, size).split() for size in (1, 4, 5, 8, 12, 30, 45, 60, 90)]
    for _ in range(350):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randrange(2)] = rng.choices(
                "xXyÉé", k=rng.randrange(3)
            )
        texts.append(words)
    return [rng.choice(" \n\t").join(words) for words in texts]


@pytest.mark.parametrize(
    ("width", "percent", "counters"),
    [(5, 75, 1 << 22), (5, 75, 64), (1, 90, 64), (2, 100, 64)],
)
def test_components_match_brute_force(crowded_spark, width, percent, counters):
    texts = [*generate_near_duplicates(counters + width), None, None, "", " "]
    rows = list(zip(Random(0).sample(range(-500, 500), len(texts)), texts))
    result_df = near_duplicate_components(
        make_df(crowded_spark, DOCUMENT_SCHEMA, rows), width, percent, counters
    )
    assert sorted(row[:3] for row in result_df.collect()) == components_by_brute_force(
        rows, width, percent
    )


@pytest.mark.parametrize(
    ("width", "percent", "counters"), [(5, 75, 1 << 22), (1, 90, 64)]
)
def test_similar_pairs_and_membership_match_brute_force(
    spark, width, percent, counters
):
    rows = list(enumerate([*generate_near_duplicates(width), None, "", " "], -100))
    shingle_sets = {
        doc_id: shingles
        for doc_id, shingles in build_shingle_sets(rows, width).items()
        if shingles
    }
    canonical_ids = {
        doc_id: min(
            other_id for other_id in shingle_sets if shingle_sets[other_id] == shingles
        )
        for doc_id, shingles in shingle_sets.items()
    }
    pairs = combinations(sorted(set(canonical_ids.values())), 2)
    sizes = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    )
    expected = [
        (a, b, overlap / union_size)
        for a, b, overlap, union_size in sizes
        if 100 * overlap >= percent * union_size
    ]

    documents_df = make_df(
        spark,
        f"{DOCUMENT_SCHEMA}, similarity int, left_id int",
        [*rows, *rows[:20], (None, rows[8][1])],
    )
    pairs_df, membership_df = similar_pairs(documents_df, width, percent, counters)
    assert sorted(membership_df.collect()) == sorted(canonical_ids.items())
    assert sorted(pairs_df.collect()) == expected and len(expected) > 100


def test_documents_in_same_candidate_group_connect_only_if_similar(spark):
    # The first three texts have the same set size and rarest words. The last makes all their other words frequent.
    texts = [
        "p q r a b c d e",
        "p q r f g h i j",
        "p q r f g h i k",
        *["a b c d e f g h i j k"] * 5,
    ]
    rows = list(enumerate(texts))
    actual = sorted(
        row[:3]
        for row in near_duplicate_components(
            make_df(spark, DOCUMENT_SCHEMA, rows), 1
        ).collect()
    )
    assert actual == components_by_brute_force(rows, 1, 75) and [
        row[2] for row in actual[:4]
    ] == [0, 1, 1, 3]


def test_connects_large_near_duplicate_cluster_without_comparing_all_pairs(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = jaccard_join._verify

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.distinct().count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    words = prose(0, 200).split()
    rows = [
        (n, " ".join([*words[: n % 200], f"own{n}", *words[n % 200 :]]))
        for n in range(1_500)
    ]
    assert {
        row.component_id
        for row in near_duplicate_components(
            make_df(spark, DOCUMENT_SCHEMA, rows)
        ).collect()
    } == {0}
    assert sum(candidate_counts) < 5 * len(rows)


def test_handles_null_ids_duplicate_rows_long_texts_and_conflicting_columns(spark):
    long_text = prose(0, 150_000)
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (1, long_text),
        (2, f"{long_text} more"),
        (3, "A  B"),
        (4, "a"),
    ]
    result_df = near_duplicate_components(
        make_df(spark, f"{DOCUMENT_SCHEMA}, size int, component_id int, doc int", rows)
    )
    expected = {
        (None, 1, None, 2),
        (1, 149_996, 1, 3),
        (2, 149_997, 1, 1),
        (3, 1, 1, 1),
        (4, 1, 4, 1),
    }
    assert set(result_df.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_components(make_df(spark, DOCUMENT_SCHEMA, [])).collect() == []
    )
    assert [
        df.collect() for df in similar_pairs(make_df(spark, DOCUMENT_SCHEMA, []))
    ] == [[], []]
