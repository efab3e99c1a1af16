"""Readers for the raw inputs in a data folder.

Trip and weather inputs come in one of two formats, and both are read into the same schema:

* packed: a single Parquet table, ``taxi_trips.parquet`` or ``weather_files.parquet``, in which
  each row records its source file;
* landing folder: ``taxi_trips/`` with monthly Parquet files, or ``weather_files/`` with JSON files.
  A month too large for one file may be a folder of part files named after the monthly file.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_from_arrays,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from fareweather.session import estimate_size_bytes
from fareweather.sources import schemas
from fareweather.sources.filesystem import Folder

TRIPS = "taxi_trips"
REISSUES = "taxi_reissues"
WEATHER_FILES = "weather_files"

# Default taximeter payment codes, used when the data folder has no payment type lookup table.
STANDARD_PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
CARD = STANDARD_PAYMENT_TYPES[1]

_MIN_BYTES_PER_CORE = 1 << 20
_WEATHER_ARCHIVE_PATH = "weather_obs.parquet"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

_TRIP_RENAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "passenger_count": "passengers_entered",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}


@dataclass(frozen=True)
class MonthlyFiles:
    """A filter that selects monthly files by their ``yyyy-MM.parquet`` suffix."""

    year: int
    months: Sequence[int] = range(1, 13)

    def __post_init__(self) -> None:
        if not self.months or not all(1 <= month <= 12 for month in self.months):
            raise ValueError(
                f"months must be between 1 and 12, got {list(self.months)}"
            )

    @property
    def endings(self) -> tuple[str, ...]:
        return tuple(f"{self.year:04d}-{month:02d}.parquet" for month in self.months)

    def among(self, df: DataFrame) -> DataFrame:
        """Filter to the rows whose ``source_file`` matches one of the selected months."""
        conditions = [col("source_file").endswith(suffix) for suffix in self.endings]
        return df.filter(reduce(operator.or_, conditions))


class TripParts:
    """Lists and reads a trip feed's Parquet part files by URI, for jobs that need only a subset."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, data_dir)
        self.name = name
        self.landing_folder = name if self._folder.exists(name) else None
        self._layouts: dict[str, str] = {}

    def listing(self, file_filter: MonthlyFiles | None = None) -> dict[str, str]:
        """Map each part's URI to its size and modification time. The reissues feed is optional."""
        if self.landing_folder:
            root_paths = _list_monthly_files(self._folder, self.name, file_filter)
        else:
            packed_path = f"{self.name}.parquet"
            root_paths = (
                [packed_path]
                if self.name == TRIPS or self._folder.exists(packed_path)
                else []
            )
        if not root_paths:
            return {}
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        metadata_df = reader.load(list(map(self._folder.path, root_paths))).selectExpr(
            "_metadata.file_path",
            "concat_ws(' ', length, unix_millis(modificationTime))",
        )
        return dict(metadata_df.collect())

    def layouts(self, part_uris: Collection[str]) -> dict[str, str]:
        """Return the DDL schema of each part file, keyed by path."""
        paths = set(map(unquote, part_uris))
        self._layouts |= _infer_file_schemas(
            self._spark, sorted(paths - self._layouts.keys())
        )
        return {path: self._layouts[path] for path in sorted(paths)}

    def read(self, part_uris: Collection[str]) -> DataFrame:
        """Read the given part files like :func:`read_trips`, adding each row's URI as ``part``."""
        reader = self._spark.read
        if any("/source_file=" in uri for uri in part_uris):
            reader = reader.option(
                "basePath", self._folder.path(f"{self.name}.parquet")
            )
        dfs = _scan_by_schema(reader, self.landing_folder, self.layouts(part_uris))
        part_col = col("_metadata.file_path").alias("part")
        return reduce(
            DataFrame.union,
            (_normalize_trip_columns(df).select("*", part_col) for df in dfs),
        )


def read_trips(
    spark: SparkSession,
    data_dir: str,
    file_filter: MonthlyFiles | None = None,
    name: str = TRIPS,
    with_origin: bool = False,
) -> DataFrame:
    """Read raw trip records with their ``source_file``, optionally filtered by month.

    ``with_origin`` adds ``origin``, a hash of each record's file and row index. It distinguishes
    duplicate records regardless of how the file is split into tasks.
    """
    folder = Folder(spark, data_dir)
    if folder.exists(name):
        paths = list(map(folder.path, _list_monthly_files(folder, name, file_filter)))
        dfs = _scan_by_schema(spark.read, name, _infer_file_schemas(spark, paths))
        return reduce(
            DataFrame.union, (_normalize_trip_columns(df, with_origin) for df in dfs)
        )
    trips_df = spark.read.schema(schemas.TRIP_TABLE).parquet(
        folder.path(f"{name}.parquet")
    )
    return _normalize_trip_columns(
        file_filter.among(trips_df) if file_filter else trips_df, with_origin
    )


def read_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reissued monthly files, with the same schema as :func:`read_trips`."""
    return read_trips(spark, data_dir, name=REISSUES)


def stream_trips(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Streaming version of :func:`read_trips` that processes each new file once.

    A single reader cannot read ``passenger_count`` as both double and bigint, so two streams
    monitor the folder and each opens only the files of its type. A bigint file that arrives during
    startup fails that run and is picked up by the next one.
    """
    folder = Folder(spark, data_dir)
    feed = TripParts(spark, data_dir, TRIPS)
    part_uris = feed.listing()
    landing_folder = feed.landing_folder
    file_schemas = feed.layouts(part_uris)
    bigint_uris = (
        uri
        for uri in part_uris
        if "passenger_count bigint" in file_schemas[unquote(uri)]
    )
    # The "" keeps the list non-empty: Spark constant-folds an empty IN, which disables file pruning.
    is_bigint_file = col("_metadata.file_path").isin("", *bigint_uris)

    def build_stream(count_type: str, file_predicate: Column) -> DataFrame:
        reader = _stream_reader(spark, files_per_batch).schema(
            _build_schema_ddl({"passenger_count": count_type})
        )
        path = (
            folder.path(landing_folder)
            if landing_folder
            else _packed_table_glob(folder, TRIPS)
        )
        df = reader.parquet(path, recursiveFileLookup=bool(landing_folder)).filter(
            file_predicate
        )
        return _normalize_trip_columns(_conform_to_schema(df, landing_folder))

    return build_stream("double", ~is_bigint_file).union(
        build_stream("bigint", is_bigint_file)
    )


def stream_trip_arrivals(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the ``path`` of each new Parquet part file in both trip feeds, without opening it."""
    feed_patterns = ",".join(f"{name},{name}.parquet" for name in (TRIPS, REISSUES))
    reader = (
        _stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    files_df = reader.load(
        Folder(spark, data_dir).path(f"{{{feed_patterns}}}"), recursiveFileLookup=True
    )
    return files_df.select(col("_metadata.file_path").alias("path"))


def read_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per weather file: ``file_path``, ``landed_at`` and the full text as ``body``."""
    files_df = _load_weather_files(spark.read, Folder(spark, data_dir))
    # The bodies compress so well that a table can have fewer input splits than there are cores.
    # Repartition small inputs so that parsing uses every core.
    num_cores = spark.sparkContext.defaultParallelism
    if estimate_size_bytes(files_df) < num_cores * _MIN_BYTES_PER_CORE:
        return files_df.repartition(num_cores, "file_path")
    return files_df


def stream_weather_files(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Streaming version of :func:`read_weather_files` that processes each new file once."""
    return _load_weather_files(
        _stream_reader(spark, files_per_batch), Folder(spark, data_dir)
    )


def has_weather_archive(spark: SparkSession, data_dir: str) -> bool:
    return Folder(spark, data_dir).exists(_WEATHER_ARCHIVE_PATH)


def read_weather_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical weather documents, already parsed into the declared nested schema."""
    return spark.read.schema(schemas.WEATHER_ARCHIVE).parquet(
        f"{data_dir}/{_WEATHER_ARCHIVE_PATH}"
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.ZONES).parquet(f"{data_dir}/taxi_zones.parquet")


def read_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment type lookup table, falling back to the standard codes if it is missing."""
    folder = Folder(spark, data_dir)
    if folder.exists("payment_types.parquet"):
        reader = spark.read.schema(schemas.PAYMENT_TYPES)
        return reader.parquet(folder.path("payment_types.parquet"))
    codes = lit(list(STANDARD_PAYMENT_TYPES)).cast("array<bigint>")
    lookup = map_from_arrays(codes, lit(list(STANDARD_PAYMENT_TYPES.values())))
    return spark.range(1).select(explode(lookup).alias(*schemas.PAYMENT_TYPES.names))


def _normalize_trip_columns(df: DataFrame, with_origin: bool = False) -> DataFrame:
    """Rename raw trip columns to their warehouse names.

    ``passenger_count`` is truncated toward zero, or null if it does not fit in an int;
    ``passengers_entered`` keeps the source value.
    """
    columns = [
        f"{name} AS {_TRIP_RENAMES.get(name, name)}"
        for name in schemas.TRIP_TABLE.names
    ]
    columns.append("try_cast(passenger_count AS int) AS passenger_count")
    if with_origin:
        columns.append(
            "xxhash64(source_file, _metadata.file_name, _metadata.row_index) AS origin"
        )
    return df.selectExpr(columns)


def _list_monthly_files(
    folder: Folder, name: str, file_filter: MonthlyFiles | None
) -> list[str]:
    suffixes = file_filter.endings if file_filter else ".parquet"
    return [
        f"{name}/{file_name}"
        for file_name in folder.names_in(name)
        if file_name.endswith(suffixes)
    ]


def _scan_by_schema(
    reader: DataFrameReader, landing_folder: str | None, file_schemas: Mapping[str, str]
) -> list[DataFrame]:
    """Return one DataFrame per schema, since a single scan fails on mismatched numeric types."""
    paths_by_schema = defaultdict(list)
    for path, schema_ddl in file_schemas.items():
        paths_by_schema[schema_ddl].append(path)
    dfs = [
        _conform_to_schema(reader.schema(schema_ddl).parquet(*paths), landing_folder)
        for schema_ddl, paths in paths_by_schema.items()
    ]
    return dfs or [reader.schema(schemas.TRIP_TABLE).parquet()]


def _conform_to_schema(df: DataFrame, landing_folder: str | None) -> DataFrame:
    """Cast the trip columns to their declared types.

    ``source_file`` is derived from the file path for a landing folder, and read from the data
    otherwise.
    """
    return df.select(
        (
            _source_file_name(landing_folder).alias("source_file")
            if landing_folder
            else "source_file"
        ),
        *(col(field.name).try_cast(field.dataType) for field in schemas.TRIP_FILE),
    )


def _source_file_name(landing_folder: str) -> Column:
    """Return the input file name, or its parent folder name if the month has multiple parts."""
    parent_dir = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    return when(parent_dir == landing_folder, col("_metadata.file_name")).otherwise(
        parent_dir
    )


def _infer_file_schemas(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Map each path to the trip schema as DDL, using the numeric types in its Parquet footer.

    A single job reads all footers. If their schemas cannot be merged, the paths are split in half
    and each half is inferred recursively.
    """
    if not paths:
        return {}
    try:
        dtypes = spark.read.parquet(
            *paths, mergeSchema=True, recursiveFileLookup=True
        ).dtypes
    except (Py4JJavaError, PySparkException) as error:
        if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
            raise
        mid = len(paths) // 2
        return _infer_file_schemas(spark, paths[:mid]) | _infer_file_schemas(
            spark, paths[mid:]
        )
    type_overrides = {
        name.lower(): dtype
        for name, dtype in dtypes
        if not dtype.startswith("timestamp")
    }
    return dict.fromkeys(paths, _build_schema_ddl(type_overrides))


def _build_schema_ddl(type_overrides: Mapping[str, str]) -> str:
    return ", ".join(
        f"{field.name} {type_overrides.get(field.name, field.dataType.simpleString())}"
        for field in schemas.TRIP_TABLE
    )


def _load_weather_files(
    reader: DataFrameReader | DataStreamReader, folder: Folder
) -> DataFrame:
    if not folder.exists(WEATHER_FILES):
        return reader.schema(schemas.WEATHER_FILES).parquet(
            _packed_table_glob(folder, WEATHER_FILES)
        )
    text_df = reader.text(
        folder.path(WEATHER_FILES),
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter="*.json",
    )
    return text_df.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("value").alias("body"),
    )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files over a week older than the newest one. Raise maxFileAge so
    # that late-arriving files are never skipped.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _packed_table_glob(folder: Folder, name: str) -> str:
    """Return a packed table's path as a glob, the only way a stream accepts a single file."""
    return folder.path(f"{{{name}}}.parquet")
