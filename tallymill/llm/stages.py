"""Pipeline stages that turn raw documents into training tokens, each consuming the previous stage's output.

Each stage takes a session, the documents and the corpus data directory. All but the last return the
same columns as their input, including extra columns with any name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.bpe import encode_texts
from tallymill.llm.decontamination import find_contamination
from tallymill.llm.jaccard_join import near_duplicate_components
from tallymill.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from tallymill.llm.substring_dedup import deduplicate_substrings
from tallymill.llm.tables import filter_by_ids, columns_except, read_corpus_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str, min_score: float = 0.25
) -> DataFrame:
    """Drop documents that match none of the labelled languages. Existing labels are unchanged.

    A document is dropped if its text is null, has no letters, or scores below ``min_score`` for every
    language. If there are no labels, only documents without letters are dropped. Duplicate rows are
    kept or dropped together.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_nest_metadata(docs), model)
    return _unnest_metadata(
        scored_df.filter(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
        ),
        docs,
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate component (75% Jaccard similarity on 5-word shingles).

    Documents with no words never match and are kept, as are rows with a null id. Rows with the same
    id and text are deduplicated.
    """
    components_df = near_duplicate_components(docs).filter(F.col("doc_id").isNotNull())
    is_canonical = F.col("doc_id") == F.col("component_id")
    has_duplicate_id = F.col("n_rows") > 1
    unique_df = filter_by_ids(
        docs,
        components_df.filter(~is_canonical | has_duplicate_id).select("doc_id"),
        "left_anti",
    )
    duplicate_ids_df = components_df.filter(is_canonical & has_duplicate_id).select(
        "doc_id"
    )
    if duplicate_ids_df.isEmpty():
        return unique_df
    return unique_df.union(
        filter_by_ids(docs, duplicate_ids_df, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also appear under a smaller ``doc_id``.

    Shorter duplicates are mostly common phrases, and removing them would damage valid prose.
    ``n_chars`` is updated, and documents with all words removed are dropped. Documents with no
    duplicate passages, a null id or null text are unchanged.
    """
    deduplicated_df = deduplicate_substrings(_nest_metadata(docs), min_words)
    is_modified = F.col("n_removed") > 0
    retained_df = deduplicated_df.filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    ).withColumn("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        char_count = F.when(
            is_modified, F.length("text").cast(docs.schema["n_chars"].dataType)
        ).otherwise(F.col("rest.n_chars"))
        retained_df = retained_df.withColumn(
            "rest", F.col("rest").withField("n_chars", char_count)
        )
    return _unnest_metadata(retained_df, docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``data_dir``.

    Each row is checked on its own text, regardless of its id. Null and empty texts are kept.
    """
    keyed_df = _nest_metadata(docs).withColumn("key", F.xxhash64("doc_id", "text"))
    contamination_df = find_contamination(
        keyed_df, read_corpus_table(spark, data_dir, "benchmark"), id_column="key"
    )
    return _unnest_metadata(
        filter_by_ids(
            keyed_df, contamination_df.filter("contaminated").select("key"), "left_anti"
        ),
        docs,
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode back to the original text).

    All rows are kept; null texts produce no tokens. Existing columns with the same names are overwritten.
    """
    token_columns = "token_ids", "n_tokens", "round_trips"
    encoded_df = encode_texts(_nest_metadata(docs), offsets=False, round_trip=True)
    validated_df = encoded_df.withColumn(
        "round_trips", F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    )
    return _unnest_metadata(validated_df, docs.drop(*token_columns), *token_columns)


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Select id, text and a struct of all non-text columns, so that operators cannot overwrite those columns."""
    return docs.select(
        "doc_id", "text", F.struct(*columns_except(docs, "text")).alias("rest")
    )


def _unnest_metadata(
    df: DataFrame, original_df: DataFrame, *extra_columns: str
) -> DataFrame:
    return df.select(
        *(
            name if name == "text" else F.col("rest")[name].alias(name)
            for name in original_df.columns
        ),
        *extra_columns
    )
