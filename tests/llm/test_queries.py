"""Test the queries against their reference SQL statements and on an empty corpus."""

import duckdb
import pyarrow as pa
import pytest

from fareweather import cli
from fareweather.llm import queries, statements
from fareweather.llm.__main__ import COMMANDS
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.repeated_span_removal, statements.REPEATED_SPAN_REMOVAL_SQL),
    ],
    ids=["near duplicates", "repeated spans"],
)
def test_query_matches_reference_sql(spark, corpus, query, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'"
        )
        assert_same_rows(query(spark, corpus), pa.table(connection.sql(statement)))


@pytest.mark.parametrize("name", COMMANDS)
def test_empty_corpus_produces_no_rows(spark, no_corpus, name):
    assert COMMANDS[name](spark, no_corpus).collect() == []


def test_cli_parses_query_options():
    options = cli.parse(
        ["packed_pieces", "data", "--tokenizers", "s3a://files"], COMMANDS
    )
    assert options.tokenizers == "s3a://files"
