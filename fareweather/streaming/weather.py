"""Structured Streaming jobs over incoming weather files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_set,
    count,
    lit,
    min_by,
    size,
    struct,
    window,
)

from fareweather.functions import clock
from fareweather.functions.weather import (
    RAINY,
    STANDARD_CATEGORIES,
    STORM_AWARE_CATEGORIES,
    STORMY,
    categorise,
)
from fareweather.operators import documents, series, weather
from fareweather.operators.documents import MEASUREMENT_COLUMNS, TIME_COLUMNS
from fareweather.operators.joins import anti_join_null_safe
from fareweather.plans.merging import merge, get_affected_partitions, upsert
from fareweather.plans.weather_loads import warn_on_out_of_range_times
from fareweather.session import cached
from fareweather.sources import inputs
from fareweather.sources.tables import (
    DIM_WEATHER,
    HOURLY_WEATHER,
    RAIN_SPELLS,
    WEATHER_COLUMNS,
    WEATHER_SKIPPED_FILES,
)
from fareweather.sources.warehouse import Batch, Warehouse
from fareweather.streaming.runner import (
    run_available_now,
    checkpoint_name,
    claim_table,
    has_rows_from_other_writer,
)

# A gap between rain observations longer than this many seconds starts a new spell.
MAX_RAIN_GAP = 2 * clock.SECONDS_PER_HOUR


def stream_weather_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Append new documents to the weather dimension and quarantine invalid files.

    Raises ``TableInUseError`` if another job has written the dimension, unless ``rebuild`` is set.
    """
    warehouse = Warehouse(spark, output)
    checkpoint = claim_table(warehouse, DIM_WEATHER, "weather_ingest", rebuild)
    if checkpoint not in map(
        warehouse.last_stream, (DIM_WEATHER, WEATHER_SKIPPED_FILES)
    ):
        # A new checkpoint restarts from the oldest file and quarantines every invalid file again.
        warehouse.clear(WEATHER_SKIPPED_FILES)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if warehouse.has_taken(DIM_WEATHER, batch):
            return
        parsed_df = weather.with_dimension_columns(
            documents.parse_bodies(batch_df), STORM_AWARE_CATEGORIES
        )
        draft, invalid_df = warehouse.draft_usable(
            DIM_WEATHER,
            parsed_df,
            documents.raw_dt().isNotNull(),
            aside=WEATHER_SKIPPED_FILES,
        )
        warehouse.append(WEATHER_SKIPPED_FILES, invalid_df, batch)
        warehouse.publish(draft, replacing=(), batch=batch)
        warn_on_out_of_range_times(warehouse, draft)

    run_available_now(
        warehouse,
        checkpoint,
        inputs.stream_weather_files(spark, data_dir, files_per_batch),
        write_batch,
    )
    return warehouse.read(DIM_WEATHER).select("file_path", *WEATHER_COLUMNS.names)


def stream_weather_dedupe(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate by observation time, appending only the first record to the dimension.

    Each micro-batch is anti-joined against the stored times. Unlike ``dropDuplicates``, this needs
    no watermark to bound state, so duplicates may arrive arbitrarily late, and partial
    aggregation reduces them before the shuffle.
    """
    warehouse = Warehouse(spark, output)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        earliest = min_by(struct("file_path", *MEASUREMENT_COLUMNS), "file_path").alias(
            "earliest"
        )
        deduped_df = (
            batch_df.groupBy(*TIME_COLUMNS)
            .agg(earliest)
            .select(*TIME_COLUMNS, "earliest.*")
        )
        if warehouse.is_empty(DIM_WEATHER):
            warehouse.append(
                DIM_WEATHER, weather.with_dimension_columns(deduped_df), batch
            )
            return
        with cached(deduped_df):
            existing_df = warehouse.read(
                DIM_WEATHER, get_affected_partitions(DIM_WEATHER, deduped_df)
            )
            new_df = anti_join_null_safe(deduped_df, existing_df, TIME_COLUMNS)
            warehouse.append(
                DIM_WEATHER, weather.with_dimension_columns(new_df), batch, compact=True
            )

    checkpoint = checkpoint_name(warehouse, DIM_WEATHER, "weather_dedupe")
    run_available_now(
        warehouse,
        checkpoint,
        _stream_documents(spark, data_dir, files_per_batch),
        write_batch,
    )
    return warehouse.read(DIM_WEATHER).select("file_path", *WEATHER_COLUMNS.names)


def stream_weather_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest fetch per observation time into the dimension, regardless of arrival order.

    Rows written by another job are preserved. In that case the stream reprocesses every file, so
    ``num_fetches`` is reset to 0 and recounted.
    """
    warehouse = Warehouse(spark, output)
    stream_name = "weather_upsert"
    if has_rows_from_other_writer(warehouse, DIM_WEATHER, stream_name):
        dimension_df = warehouse.read(DIM_WEATHER)
        warehouse.replace(DIM_WEATHER, dimension_df.withColumn("num_fetches", lit(0)))

    def merge_latest_fetches(
        existing_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        return weather.build_weather_dimension(
            existing_df.select(incoming_df.columns).union(incoming_df)
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        merge(
            warehouse,
            DIM_WEATHER,
            weather.get_latest_fetches(batch_df),
            merge_latest_fetches,
            batch,
        )

    checkpoint = checkpoint_name(warehouse, DIM_WEATHER, stream_name)
    run_available_now(
        warehouse,
        checkpoint,
        _stream_documents(spark, data_dir, files_per_batch),
        write_batch,
    )
    return warehouse.read(DIM_WEATHER).drop("stray_dt")


def stream_hourly_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    max_lateness: str | None = None,
) -> DataFrame:
    """Maintain weather averages per event-time hour; late documents update their window.

    State is one row per hour. With ``max_lateness``, such as ``'30 days'``, a watermark closes
    older windows and evicts their state. By default, windows never close.
    """
    warehouse = Warehouse(spark, output)
    observations_df = _stream_observations(spark, data_dir, files_per_batch)
    if max_lateness:
        observations_df = observations_df.withWatermark("timestamp", max_lateness)
    hourly_df = (
        observations_df.groupBy(window("timestamp", "1 hour"))
        .agg(
            count("*").alias("num_documents"),
            avg("temperature").alias("avg_temperature"),
            avg("humidity").alias("avg_humidity"),
            avg("wind_speed").alias("avg_wind_speed"),
            F.min(categorise(col("weather_condition"))).alias("weather_category"),
        )
        .withColumns({"hour_start": col("window.start"), "hour_end": col("window.end")})
    )
    run_available_now(
        warehouse,
        "hourly_weather",
        hourly_df,
        lambda batch_df, _: upsert(warehouse, HOURLY_WEATHER, batch_df),
    )
    return warehouse.read(HOURLY_WEATHER)


def stream_rain_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize rain observations into spells; a late observation can merge two spells.

    State is kept per rainy clock hour, which always belongs to a single spell, rather than per
    spell, which could grow without bound. Spells are recomputed from the hourly aggregates in
    every micro-batch, so none is left stale.
    """
    warehouse = Warehouse(spark, output)
    condition = col("weather_condition")
    rainy_hours_df = (
        _stream_observations(spark, data_dir, files_per_batch)
        .filter(condition.isin(*STANDARD_CATEGORIES[RAINY]))
        .groupBy(clock.hour_start("timestamp").alias("hour_start"))
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            size(collect_set("timestamp")).alias(
                "num_observations"
            ),  # At most 3,600 per hour
            F.max("wind_speed").alias("max_wind_speed"),
            bool_or(condition.isin(*STORM_AWARE_CATEGORIES[STORMY])).alias(
                "has_thunder"
            ),
        )
    )
    aggregations = {
        "num_observations": F.sum,
        "max_wind_speed": F.max,
        "has_thunder": bool_or,
    }

    def write_batch(batch_df: DataFrame, _: Batch) -> None:
        spells_df = series.merge_adjacent_spans(
            batch_df, "first_seen", "last_seen", MAX_RAIN_GAP, aggregations
        )
        warehouse.replace(RAIN_SPELLS, spells_df)

    run_available_now(
        warehouse, "rain_spells", rainy_hours_df, write_batch, output_mode="complete"
    )
    return warehouse.read(RAIN_SPELLS)


def _stream_documents(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return documents.parse_flat_documents(
        inputs.stream_weather_files(spark, data_dir, files_per_batch)
    )


def _stream_observations(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    files_df = inputs.stream_weather_files(spark, data_dir, files_per_batch)
    return documents.extract_file_observations(files_df)
