import duckdb
import pytest

from tallymill.llm import queries
from tallymill.llm.plain_sql import get_corpus_sql
from tests.support.compare import (
    SPARK_TYPE_NAMES,
    assert_same_rows,
    collect_sorted_rows,
)

QUERIES_WITH_SQL = [
    queries.near_duplicate_groups,
    queries.nearest_embeddings,
    queries.deduplicated_passages,
    queries.url_verdicts,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(get_corpus_sql(query))
        types = [str(sql_type).lower() for sql_type in expected.types]
        assert result_df.dtypes == [
            (name, SPARK_TYPE_NAMES.get(t, t))
            for name, t in zip(expected.columns, types)
        ]
        assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())
