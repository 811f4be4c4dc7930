import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm.bloom import BitSlicedBloom
from tallymill.llm.language_id import identify_languages, train_language_model
from tallymill.llm.queries import document_languages
from tests.llm.support import make_df, prose, read_table_rows

LABELLED_SCHEMA = "text string, lang string"


def test_identifies_languages_of_held_out_sample_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_held_out_labels_do_not_affect_predictions(spark, sample_dir, tmp_path):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    relabelled_df = documents_df.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(document_languages(spark, str(tmp_path)).collect()) == sorted(
        document_languages(spark, sample_dir).collect()
    )


def test_bloom_filters_contain_all_members_and_estimate_false_positive_rates(spark):
    rng = np.random.default_rng(0)
    members = {
        set_number: rng.integers(-(2**63), 2**63, 150 * (set_number + 1))
        for set_number in range(11)
    }
    rows = [
        (set_number, value)
        for set_number, values in members.items()
        for value in values.tolist()
    ]
    bloom = BitSlicedBloom.build(
        make_df(spark, "set_number int, hash bigint", rows), 11, 2048
    )
    non_members = rng.integers(-(2**63), 2**63, 100_000)
    for set_number, values in members.items():
        plane, bit = divmod(set_number, 8)
        assert (bloom.masks(values, plane) >> bit & 1).all()
        observed_rate = (bloom.masks(non_members, plane) >> bit & 1).mean()
        assert observed_rate == pytest.approx(
            bloom.false_positive_rates()[set_number], abs=0.01
        )


def test_score_corrects_for_false_positives_of_saturated_filter(spark):
    cyrillic_letters = " ".join(map(chr, range(0x430, 0x450)))
    model = train_language_model(
        make_df(spark, LABELLED_SCHEMA, [(prose(0, 1_500, cyrillic_letters), "rich")]),
        slots=8192,
    )
    [row] = identify_languages(
        make_df(spark, LABELLED_SCHEMA, [(prose(1, 5_000),)]), model
    ).collect()
    assert model.false_positive_rates[0] > 0.5 and row.score < 0.2


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    scripts = {
        f"l{n:02}": " ".join(chr(0x4E00 + 6 * n + offset) for offset in range(6))
        for n in range(10)
    }
    training_rows = [
        (prose(0, 300, letters), lang) for lang, letters in scripts.items()
    ]
    training_rows += [
        (prose(0, 300), "twin_b"),
        (prose(0, 300), "twin_a"),
        ("zzz", None),
        (None, "mute"),
        ("12", "digits"),
    ]
    model = train_language_model(make_df(spark, LABELLED_SCHEMA, training_rows))
    expected = [
        (None, "und"),
        ("", "und"),
        ("12 ?!", "und"),
        (prose(1, 200_000).upper(), "twin_a"),
    ]
    expected += [(prose(1, 9, letters), lang) for lang, letters in scripts.items()] * 2
    rows = identify_languages(
        make_df(spark, f"{LABELLED_SCHEMA}, score string, hash int", expected), model
    ).collect()
    assert [(row.text, row.lang_pred) for row in rows] == expected
    assert all((row.score == 0) == (row.lang == "und") for row in rows)


def test_handles_empty_training_set_and_empty_input(spark):
    model = train_language_model(make_df(spark, LABELLED_SCHEMA, []))
    assert identify_languages(
        make_df(spark, LABELLED_SCHEMA, [("word",)]), model
    ).collect() == [("word", None, "und", 0)]
    assert (
        identify_languages(make_df(spark, LABELLED_SCHEMA, []), model).collect() == []
    )
