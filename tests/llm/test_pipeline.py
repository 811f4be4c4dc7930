from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.support import make_df, prose, yardstick_encoding

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score int, rest int, `key` int"
PASSAGE = prose(100, 60)
PHRASE = prose(101, 15)
QUESTION = prose(102, 20)
TEXTS = [
    *enumerate(prose(n, 200) for n in range(5)),
    (4, prose(4, 200)),
    (10, None),
    (11, ""),
    (12, "123 !!!"),
    (20, prose(1, 200)),
    (21, prose(2, 195)),
    (30, f"{prose(30, 100)} {PASSAGE} {PHRASE}"),
    (31, f"{prose(31, 100)}\n{PASSAGE}"),
    (32, f"{PHRASE} {prose(32, 100_000)}"),
    (40, f"{prose(40, 100)} {QUESTION}"),
    (None, prose(50, 100)),
    (None, QUESTION),
]


def write_corpus(spark, data_dir, rows) -> str:
    make_df(spark, SCHEMA, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "item_id bigint, text string", [(1, QUESTION)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the pipeline and return its input directory, output directory and result rows."""
    rows = [
        (doc_id, text, "xx", "web", len(text or ""), 1, 2, 3) for doc_id, text in TEXTS
    ]
    rows.append((13, prose(13, 100, "qw zx vq ж"), None, None, None, 1, 2, 3))
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    return (
        data_dir,
        f"{data_dir}/out",
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect(),
    )


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, finished):
    data_dir, output_dir, _ = finished
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [[10, 11, 12, 13], [4, 20, 21], [], [None, 40]]
    ):
        output_df = spark.read.parquet(f"{output_dir}/{name}/attempt-1")
        assert output_df.dtypes == input_df.dtypes
        assert [
            row[0]
            for row in input_df.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .sort(1)
            .collect()
        ] == dropped_ids
        input_df = output_df


def test_preserves_clean_texts_and_removes_long_duplicate_passage(finished):
    assert len(finished[2]) == 9
    for row in finished[2]:
        assert (row.doc_id, row.text) in [
            (31, prose(31, 100)),
            *(doc for doc in TEXTS if doc[0] != 31),
        ]
        assert (row.n_chars, row.score, row.rest, row.key, row.round_trips) == (
            len(row.text),
            1,
            2,
            3,
            True,
        )
        assert row.token_ids == yardstick_encoding().encode_ordinary(row.text)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, finished, monkeypatch
):
    data_dir, output_dir, rows = finished
    Path(output_dir, "added", "attempt-1").mkdir(parents=True)
    completed_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*completed_stages, ("added", lambda _spark, df, _data_dir: df)],
    )
    assert corpus_pipeline.run(spark, data_dir, output_dir).count() == len(rows)


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(spark):
    _, keep_known_languages = corpus_pipeline.STAGES[0]
    filtered_df = keep_known_languages(
        spark, make_df(spark, SCHEMA, [(1, "é"), (2, "1"), (3, None)]), ""
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
