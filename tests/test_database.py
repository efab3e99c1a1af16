"""Test the JDBC export against an in-process embedded Derby database."""

import pytest
from fareweather.errors import DataCheckError, EmptyLoadError, MissingConfigError
from fareweather.sources.database import (
    SETTINGS_PREFIX,
    Connection,
    Database,
    ExportReport,
)
from tests.comparing import collect_sorted_column


@pytest.fixture
def database(spark):
    embedded_db = Database.throwaway(spark)
    spark.conf.set(f"{SETTINGS_PREFIX}url", embedded_db.url)
    yield embedded_db
    spark.conf.unset(f"{SETTINGS_PREFIX}url")


def make_duplicated_numbers(spark, count):
    """Return each value twice, to check that the export preserves legitimate duplicates."""
    return spark.range(2 * count).selectExpr("id DIV 2 AS number")


def test_refill_preserves_dependent_views(spark, database):
    database.refill("numbers", make_duplicated_numbers(spark, 1))
    with database.connect(spark) as connection:
        connection.execute(
            'CREATE VIEW large AS SELECT * FROM numbers WHERE "number" > 1'
        )
    database.refill("numbers", make_duplicated_numbers(spark, 3))
    assert collect_sorted_column(database.read(spark, "large"), "number") == [2, 2]


def test_refill_supports_table_with_identity_column_and_no_unit_column(spark, database):
    with database.connect(spark) as connection:
        connection.execute(
            'CREATE TABLE own ("id" INT GENERATED ALWAYS AS IDENTITY, "number" INT)'
        )
    database.refill(
        "own",
        make_duplicated_numbers(spark, 1).selectExpr("*", "'a' AS note"),
        unit="note",
    )
    assert sorted(database.read(spark, "own").collect()) == [(1, 0), (2, 0)]


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    original_write = Database._write

    def write_twice(self, df, table, mode, *types):
        for _ in range(2 if mode == "append" else 1):
            original_write(self, df, table, mode, *types)

    monkeypatch.setattr(Database, "_write", write_twice)
    assert database.refill(
        "numbers", make_duplicated_numbers(spark, 2)
    ) == ExportReport(4, 4)


def test_failed_or_empty_refill_preserves_existing_rows_and_leaves_no_staging_table(
    spark, database, monkeypatch
):
    database.refill("numbers", make_duplicated_numbers(spark, 1))
    with pytest.raises(EmptyLoadError):
        database.refill("numbers", make_duplicated_numbers(spark, 0))
    monkeypatch.setattr(Connection, "copy", lambda *_, **__: 0)
    with pytest.raises(DataCheckError):
        database.refill("numbers", make_duplicated_numbers(spark, 5))
    assert collect_sorted_column(database.read(spark, "numbers"), "number") == [0, 0]
    tables = database.read(spark, "sys.systables").filter("TABLETYPE = 'T'")
    assert collect_sorted_column(tables, "TABLENAME") == ["NUMBERS"]


def test_refill_preserves_long_text_and_counts_nulled_values(spark, database):
    database.refill(
        "notes", spark.sql("SELECT nullif('short', '') AS note, nullif(1D, 0) AS value")
    )
    rows = [("é" * 9000, float("nan")), (None, float("-inf")), ("", 2.0)]
    report = database.refill(
        "notes", spark.createDataFrame(rows, "note string, value double")
    )
    assert report == ExportReport(rows_added=3, rows_in_table=3, values_nulled=2)
    stored_rows = database.read(spark, "notes").drop("id").collect()
    assert set(stored_rows) == {("é" * 9000, None), (None, None), ("", 2.0)}


def test_cluster_requires_database_config(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(MissingConfigError):
        Database.of_session(spark)
    with pytest.raises(MissingConfigError):
        Database.throwaway(spark)


def test_repr_hides_credentials():
    fake_password = "not-a-real-password"  # dummy value for this test
    assert fake_password not in repr(
        Database(f"jdbc:any://host?p={fake_password}", {"password": fake_password})
    )
