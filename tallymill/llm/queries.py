"""Queries that run each corpus operator on a full table, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.bpe import encode_texts
from tallymill.llm.decontamination import find_contamination
from tallymill.llm.jaccard_join import near_duplicate_components
from tallymill.llm.language_id import identify_languages, train_language_model
from tallymill.llm.substring_dedup import deduplicate_substrings
from tallymill.llm.tables import read_corpus_table
from tallymill.llm.top_k_search import quantise, top_k_by_inner_product
from tallymill.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tallymill.llm.warc import read_records, write_archives
from tallymill.sources.scratch import new_scratch_path

FOLDS = 5
QUANTISATION_SCALE = 64
QUERY_STRIDE = 20
NEIGHBOURS = 20

# Crawl rules as (host, path, verdict).
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 20% ``held_out`` split from training.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    """
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    documents_df = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(documents_df.filter(~F.col("held_out")))
    return identify_languages(documents_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back each record's metadata.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.
    """
    archive_dir = output_dir or new_scratch_path(spark, "warc")
    records_df = read_records(
        write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir),
        archive_dir,
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at a 75% Jaccard similarity threshold on 5-word shingles.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest document id in the component.
    """
    return near_duplicate_components(_texts(spark, data_dir)).drop("n_rows")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, quantising vectors in steps of 1/64.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Self-matches are excluded.
    """
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantise(F.col("embedding"), QUANTISATION_SCALE).alias("vector")
    )
    return top_k_by_inner_product(
        vectors_df.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors_df, NEIGHBOURS
    ).drop("scored")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, producing digests for comparison with another tokenizer.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids joined by commas) and ``decoded_sha256``.
    """
    return encode_texts(_texts(spark, data_dir), round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word sequence that also appears in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` (of the remaining words joined by spaces).
    """
    text_digest = F.sha2(_normalize_whitespace(F.col("kept_text")), 256).alias(
        "kept_sha256"
    )
    return deduplicate_substrings(_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", text_digest
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with different numbers and names.

    Returns ``doc_id``, ``contaminated``, ``item_ids``, ``matched_words`` and ``reparameterised``.
    """
    return find_contamination(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl rules to every page's URL. URLs that match no rule are allowed.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.
    """
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    ).drop("url")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _normalize_whitespace(text: Column) -> Column:
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
