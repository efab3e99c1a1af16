"""Declarative data tests. All tests on the same DataFrame run in a single scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from fareweather import datasets
from fareweather.errors import DataCheckError
from fareweather.functions.numbers import total
from fareweather.operators.joins import join_lookup
from fareweather.session import materialize
from fareweather.sources import inputs

# Width of the description column in relational copies of the weather dimension.
DESCRIPTION_LENGTH = 100


@dataclass(frozen=True)
class ForbiddenCondition:
    """Fails rows where ``condition`` is true; a null condition passes."""

    name: str
    condition: Column


@dataclass(frozen=True)
class AcceptedValues:
    """Fails rows where ``column`` is null or not in the single-column DataFrame ``allowed``."""

    name: str
    column: str
    allowed: DataFrame


@dataclass(frozen=True)
class Unique:
    """Fails every row whose non-null ``column`` value is duplicated."""

    name: str
    column: str


def run_tests(
    df: DataFrame,
    tests: Sequence[ForbiddenCondition | AcceptedValues],
    unique: Unique | None = None,
) -> DataFrame:
    """Return one row per test: ``test_name``, ``rows_checked``, ``rows_failed`` and ``passed``."""
    failure_counts: dict[str, Column] = {}
    for test in tests:
        if isinstance(test, AcceptedValues):
            allowed = (
                test.allowed.toDF(test.column)
                .distinct()
                .withColumn(test.name, lit(True))
            )
            df = join_lookup(df, allowed, test.column)
            failure_counts[test.name] = count_if(isnull(test.name))
        else:
            failure_counts[test.name] = count_if(test.condition)
    rows_checked = F.count("*")
    if unique:
        per_key_counts = [count.alias(name) for name, count in failure_counts.items()]
        df = df.groupBy(unique.column).agg(rows_checked.alias("_rows"), *per_key_counts)
        is_duplicate = isnotnull(unique.column) & (col("_rows") > 1)
        failure_counts = {name: total(name) for name in failure_counts}
        failure_counts[unique.name] = total(when(is_duplicate, col("_rows")))
        rows_checked = total("_rows")
    results = [
        struct(
            lit(name).alias("test_name"),
            rows_checked.alias("rows_checked"),
            rows_failed.alias("rows_failed"),
            (rows_failed == 0).alias("passed"),
        )
        for name, rows_failed in failure_counts.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))


def warehouse_tests(
    spark: SparkSession, data_dir: str, *, must_pass: Sequence[str] = ()
) -> DataFrame:
    """Test valid trips and archived weather for nulls, invalid values, duplicates and text length.

    All tests run and are reported. The job itself fails only for those named in ``must_pass``.
    """
    zones = inputs.read_zones(spark, data_dir).select("location_id")
    payment_codes = inputs.read_payment_types(spark, data_dir).select("payment_type_id")
    trip_tests = [
        ForbiddenCondition("passengers_filled", isnull("passenger_count")),
        ForbiddenCondition("tip_not_negative", col("tip_amount") < 0),
        AcceptedValues("payment_listed", "payment_type", payment_codes),
        AcceptedValues("pickup_zone_listed", "pickup_location_id", zones),
        AcceptedValues("dropoff_zone_listed", "dropoff_location_id", zones),
    ]
    weather_tests = [
        ForbiddenCondition("time_filled", isnull("dt")),
        ForbiddenCondition("temperature_filled", isnull("main.temp")),
        ForbiddenCondition(
            "description_fits",
            length(get("weather.description", 0)) > DESCRIPTION_LENGTH,
        ),
    ]
    archive = inputs.read_weather_archive(spark, data_dir)
    results = run_tests(datasets.read_valid_trips(spark, data_dir), trip_tests).union(
        run_tests(archive, weather_tests, Unique("time_unique", "dt"))
    )
    if must_pass:
        results = materialize(results, "test-results")
        failed_tests = set(must_pass) - {
            row.test_name for row in results.collect() if row.passed
        }
        if failed_tests:
            raise DataCheckError(f"data tests did not pass: {sorted(failed_tests)}")
    return results
