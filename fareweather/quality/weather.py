"""Data quality reports on malformed, missing, late and conflicting raw weather data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    lower,
    octet_length,
    trim,
    unix_seconds,
    when,
)

from fareweather import datasets
from fareweather.functions import clock
from fareweather.functions.clock import FEED_PERIOD, Period
from fareweather.functions.numbers import total
from fareweather.functions.weather import (
    CONDITIONS,
    PLAUSIBLE_RANGES,
    STANDARD_CATEGORIES,
    STORM_AWARE_CATEGORIES,
    categorise,
    normalise_to_celsius,
)
from fareweather.operators import documents, series
from fareweather.operators.json_fields import profile_json_fields
from fareweather.sources import inputs
from fareweather.sources.tables import WEATHER_QUARANTINE
from fareweather.sources.warehouse import Warehouse


def weather_bad_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine and list files with parse errors, missing timestamps or type mismatches."""
    parsed_df = documents.parse_bodies(inputs.read_weather_files(spark, data_dir))
    quarantined_df = Warehouse(spark, output).replace(
        WEATHER_QUARANTINE, parsed_df.filter("problem IS NOT NULL")
    )
    return quarantined_df.withColumn("body_length", length("body")).drop("body")


def weather_schema_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields, their types and when they first appeared, to detect schema drift."""
    return profile_json_fields(inputs.read_weather_files(spark, data_dir))


def weather_hour_coverage(
    spark: SparkSession, data_dir: str, *, period: Period = FEED_PERIOD
) -> DataFrame:
    """Label each expected hour missing, single or repeated, and flag hours outside the period."""
    counts_df = (
        datasets.read_landing_observations(spark, data_dir).groupBy("timestamp").count()
    )
    hourly_df = series.with_empty_hours(
        counts_df.select(clock.hour_start("timestamp").alias("hour_start"), "count"),
        period,
    )
    status = (
        when(~period.holds("hour_start"), "outside")
        .when(total("count") == 0, "missing")
        .when(total("count") == 1, "single")
        .otherwise("repeated")
    )
    return hourly_df.groupBy("hour_start").agg(
        total("count").alias("num_documents"),
        count("count").alias("distinct_times"),
        status.alias("status"),
    )


def weather_outages(
    spark: SparkSession, data_dir: str, *, period: Period = FEED_PERIOD
) -> DataFrame:
    """Return the ranges of consecutive hours with no temperature reading, for backfilling."""
    observations_df = datasets.read_landing_observations(spark, data_dir).select(
        clock.hour_start("timestamp").alias("hour_start"), "timestamp", "temperature"
    )
    missing_hours_df = (
        series.with_empty_hours(observations_df, period)
        .groupBy("hour_start")
        .agg(
            count("timestamp").alias("documents"), count("temperature").alias("usable")
        )
        .filter(period.holds("hour_start") & (col("usable") == 0))
        .selectExpr(
            "hour_start AS first_hour",
            "hour_start AS last_hour",
            "1L AS missing_hours",
            "documents AS unusable_documents",
        )
    )
    aggregations = {"missing_hours": F.sum, "unusable_documents": F.sum}
    return series.merge_adjacent_spans(
        missing_hours_df,
        "first_hour",
        "last_hour",
        clock.SECONDS_PER_HOUR,
        aggregations,
    )


def weather_repeat_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observation times with conflicting readings, where deduplication order matters."""
    readings_df = (
        datasets.read_landing_observations(spark, data_dir)
        .groupBy(col("timestamp").alias("observed_at"), *documents.MEASUREMENT_COLUMNS)
        .agg(count("*").alias("documents"), F.max("file_path").alias("file_path"))
    )
    return (
        readings_df.groupBy("observed_at")
        .agg(
            F.sum("documents").alias("num_documents"),
            count("*").alias("num_readings"),
            count_distinct("weather_condition").alias("num_conditions"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.max("file_path").alias("latest_file"),
        )
        .filter("num_readings > 1")
    )


def weather_value_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents with correctly typed but implausible values, with suggested corrections.

    Load jobs store values as reported, so a single reading in kelvin skews an average, and 'RAIN'
    is categorised as 'Other'. ``faults`` lists the columns that failed validation. A repaired
    value is null if no correction can be inferred from the reported one.
    """
    temperature = col("temperature")
    condition = col("weather_condition")
    checks = {
        name: col(name).between(*bounds) for name, bounds in PLAUSIBLE_RANGES.items()
    }
    checks["weather_condition"] = condition.isin(*CONDITIONS)
    failed_columns = [when(~is_valid, name) for name, is_valid in checks.items()]
    canonical_matches = [
        when(lower(trim(condition)) == name.lower(), name) for name in CONDITIONS
    ]
    validated_df = datasets.read_landing_documents(spark, data_dir).select(
        "file_path",
        col("timestamp").alias("observed_at"),
        concat_ws(",", *failed_columns).alias("faults"),
        temperature,
        normalise_to_celsius(temperature).alias("repaired_temperature"),
        "humidity",
        "wind_speed",
        condition,
        coalesce(*canonical_matches).alias("repaired_condition"),
    )
    return validated_df.filter("faults != ''")


def weather_category_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hourly and batch category of each reported condition, with document counts."""
    condition = col("weather_condition")
    hourly_category = categorise(condition, STORM_AWARE_CATEGORIES)
    batch_category = categorise(condition, STANDARD_CATEGORIES)
    return (
        datasets.read_landing_documents(spark, data_dir)
        .groupBy(condition)
        .agg(
            hourly_category.alias("hourly_category"),
            batch_category.alias("batch_category"),
            (hourly_category != batch_category).alias("differs"),
            count("*").alias("num_documents"),
            count_distinct(documents.raw_dt()).alias("distinct_times"),
        )
    )


def weather_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, bytes, late-arriving documents and misnamed files per landing date.

    A file is misnamed if its name does not match its ``dt``, which is always the case when ``dt``
    cannot be represented as a timestamp.
    """
    dt = documents.raw_dt()
    delay_seconds = unix_seconds("landed_at") - dt.cast("decimal(19, 0)")
    expected_suffix = concat(clock.format_file_timestamp("timestamp"), lit(".json"))
    is_misnamed = dt.isNotNull() & ~col("file_path").endswith(
        expected_suffix
    ).eqNullSafe(True)
    return (
        documents.parse_bodies(inputs.read_weather_files(spark, data_dir))
        .groupBy(clock.utc_date("landed_at").alias("landing_date"))
        .agg(
            count("*").alias("num_files"),
            total(octet_length("body")).alias("total_bytes"),
            count(dt).alias("num_documents"),
            count_if(delay_seconds > clock.SECONDS_PER_HOUR).alias("over_one_hour"),
            count_if(delay_seconds > clock.SECONDS_PER_DAY).alias("over_one_day"),
            F.max(delay_seconds).try_cast("bigint").alias("max_delay_seconds"),
            count_if(is_misnamed).alias("misnamed"),
        )
    )
