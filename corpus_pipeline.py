"""Convert raw documents to training tokens: ``spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import stages
from tallymill.llm.tables import read_corpus_table
from tallymill.session import start_session
from tallymill.sources.files import SharedPath
from tallymill.sources.scratch import new_scratch_path, short_lived_stages

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_duplicates", stages.keep_one_of_near_duplicates),
    ("substring_dedup", stages.cut_repeated_passages),
    ("decontamination", stages.drop_benchmark_leaks),
    ("bpe_encoding", stages.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet under ``output_dir`` (by default a new shared directory), which the next
    stage reads. Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        completion_marker = SharedPath(spark, f"{output_dir}/{name}/_finished")
        if not completion_marker.exists():
            attempt = f"attempt-{len(SharedPath(spark, f'{output_dir}/{name}').names('attempt-*')) + 1}"
            with short_lived_stages():
                transform(spark, docs, sf_dir).write.parquet(
                    f"{output_dir}/{name}/{attempt}"
                )
            completion_marker.create(attempt)
        docs = spark.read.parquet(
            f"{output_dir}/{name}/{completion_marker.read_text()}"
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="each stage gets a folder of its name below this one"
    )
    folders = parser.parse_args()
    run(start_session("corpus_pipeline"), folders.input, folders.output)
