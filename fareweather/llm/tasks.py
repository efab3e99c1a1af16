"""Helpers for running Arrow and NumPy code in Spark tasks, in batches of a few megabytes."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareweather.llm.words import run_bounds
from fareweather.session import new_scratch_folder
from fareweather.sources.filesystem import Folder

Columns = Mapping[str, pa.Array | np.ndarray | list]

_SLICE_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: WeakSet = WeakSet()


def apply_arrow_udf(
    func: Callable[..., Columns], schema: str, *inputs: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF and return the result as a struct column.

    ``func`` takes one array per input and returns one per schema field. Only the input columns are
    serialized to Python; the rest of the row stays in the JVM.
    """
    _configure_session(SparkSession.active())
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns):
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        results = [
            _to_record_batch(func(*chunk.columns), arrow_schema)
            for chunk in slices(batch)
        ]
        return (
            pa.Table.from_batches(results, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic so Spark does not duplicate it into every filter on its result.
    return arrow_udf(process_batch, spark_schema).asNondeterministic()(*inputs)


def flat_map_batches(
    df: DataFrame, func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Map each batch to any number of rows. ``func`` receives the columns of ``df`` in order."""
    return map_partitions(
        df, lambda batches: (func(*batch.columns) for batch in batches), schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``flat_map_batches``, but ``func`` iterates over a whole partition and can keep state."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        chunks = (chunk for batch in batches for chunk in slices(batch))
        return (_to_record_batch(columns, arrow_schema) for columns in func(chunks))

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must bound the group size."""
    _configure_session(df.sparkSession)
    return df.groupBy(key).applyInArrow(lambda group: func(group), schema)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of ``batch``, bounded by text size. Oversized rows are never split."""
    row_sizes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    for start, end in pairwise(run_bounds(np.cumsum(row_sizes) // _SLICE_BYTES)):
        yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(columns), schema=arrow_schema)


def _configure_session(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session, unless already set, and ship the package.

    Batches are kept small because the JVM (off-heap) and Python both hold several copies of each.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _SLICE_BYTES // 2)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(_PACKAGE_DIR.parent)),
                module_path.read_bytes(),
            )
    folder = Folder(spark, new_scratch_folder(spark, "code"))
    archive_name = f"library/{_PACKAGE_DIR.name}.zip"
    folder.create_bytes(archive_name, zip_buffer.getvalue())
    sc.addPyFile(folder.path(archive_name))
    _contexts_with_package.add(sc)
