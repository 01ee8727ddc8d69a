import duckdb
import pytest

from blockflow.llm import queries
from blockflow.registry import load_equivalent_sql


@pytest.mark.parametrize(
    "query",
    [queries.repeated_lines, queries.nearest_embeddings, queries.repeated_passages],
)
def test_query_matches_equivalent_sql(spark, medium_data, query):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{medium_data}/{table}.parquet").create_view(table)
    expected = connection.sql(load_equivalent_sql(query.__name__))
    actual = query(spark, medium_data)
    assert actual.columns == expected.columns
    assert sorted(actual.collect()) == sorted(expected.fetchall())
