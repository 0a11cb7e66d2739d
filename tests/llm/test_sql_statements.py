import duckdb
import pytest

from gatelog.catalog import load_sql_statement
from gatelog.llm.near_dedup import near_duplicate_classes
from gatelog.llm.quality_rules import rule_verdicts
from gatelog.llm.substring_dedup import repeated_word_removal
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "query", [rule_verdicts, repeated_word_removal, near_duplicate_classes]
)
def test_query_matches_reference_sql(spark, sample_tables, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_sql_statement(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, sample_tables).toArrow(), expected)
