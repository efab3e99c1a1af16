"""Deterministic sampling that is stable across runs, input partitioning and task retries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    least,
    lit,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
)

from fareweather.functions import clock
from fareweather.functions.clock import Period
from fareweather.functions.numbers import row_hash, deterministic_uniform
from fareweather.operators.copies import count_duplicates, explode_duplicates
from fareweather.operators.joins import join_lookup
from fareweather.session import cut_lineage, materialize

# Default seed, sample fraction for the trip load, and target fraction for the staging sample.
SEED = 42
LOAD_FRACTION = 0.01
STAGING_FRACTION = 0.003

FIRST_QUARTER = Period(date(2022, 1, 1), date(2022, 4, 1))

# There is one stratum per hour of the week, so every per-stratum list has this length.
_NUM_STRATA = 7 * 24

# Maximum number of rows that one task should sort for a single block.
MAX_BLOCK_ROWS = 250_000


@dataclass(frozen=True)
class HeadSample:
    """Spec for keeping the first ``kept_slices`` of ``slices`` per hour and weekday of ``period``."""

    period: Period = FIRST_QUARTER
    slices: int = 1000
    kept_slices: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.kept_slices <= self.slices:
            raise ValueError(f"cannot keep {self.kept_slices} of {self.slices} slices")

    def quota(self, size: Column) -> Column:
        """Return the kept slices' row count. As in ``ntile``, the first slices get the remainder."""
        remainder = size % self.slices
        rows_per_slice = ((size - remainder) / self.slices).cast("bigint")
        return rows_per_slice * self.kept_slices + least(
            remainder, lit(self.kept_slices)
        )


def is_sampled(fraction: float, seed: int = SEED) -> Column:
    """Return a Bernoulli sampling predicate keyed on each raw record's position in its file."""
    return deterministic_uniform(seed, "origin") < _validate_fraction(fraction)


def deterministic_sample(df: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Sample each row by a hash of its own values, so duplicates are kept or dropped together.

    A larger fraction returns a superset.
    """
    return df.filter(
        deterministic_uniform(seed, row_hash(df.columns)) < _validate_fraction(fraction)
    )


def head_sample(
    trips: DataFrame,
    sample: HeadSample = HeadSample(),
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Return the rows with ``ntile(slices) <= kept_slices`` per hour and weekday, by pickup time.

    Ties are broken by the remaining columns, in order. ``ntile`` would sort all trips in 168 tasks.
    Instead, per-minute counts locate each stratum's cutoff, and only rows up to it are shuffled.
    """
    order_by = [
        "pickup_datetime",
        *(name for name in trips.columns if name != "pickup_datetime"),
    ]
    df = trips.filter(sample.period.holds("pickup_datetime")).withColumns(
        {
            "_stratum": _stratum_index(),
            "_block": floor(unix_seconds(order_by[0]) / clock.SECONDS_PER_MINUTE),
        }
    )
    cutoffs = _find_cutoffs(df, sample.quota(col("_size")))
    # Unlike the per-stratum cutoffs, their overall upper bound can be pushed down to the scan.
    upper_bound = timestamp_seconds(
        lit((max(cutoffs.last_block) + 1) * clock.SECONDS_PER_MINUTE)
    )
    df = df.filter(col("pickup_datetime") < upper_bound)
    if max(cutoffs.largest_block) > max_block_rows:
        df = _split_by_range(_filter_to_cutoff_block(df, cutoffs), order_by)
        cutoffs = _find_cutoffs(df, _lookup_by_stratum(cutoffs.quota))
    return _take_quota(df, cutoffs, order_by).select(trips.columns)


def stratified_sample(
    trips: DataFrame,
    fraction: float = STAGING_FRACTION,
    seed: int = SEED,
    margin: float = 6.0,
) -> DataFrame:
    """Return a uniform sample of exactly ``fraction`` of each hour and weekday, rounded up.

    Every row, including each duplicate, gets a random score, and the lowest scores are selected.
    Only rows scoring below the expected cutoff plus ``margin`` standard deviations are ranked. If
    a stratum misses its quota, the margin is widened, so it never affects the result. Duplicates
    are found by counting hashes, so full rows are shuffled only if a copy could be selected.
    """
    decimal_fraction = lit(Decimal(str(_validate_fraction(fraction))))
    stratum_counts = trips.groupBy(_stratum_index().alias("_stratum")).count()
    stratum_counts = stratum_counts.select(
        "_stratum", "count", ceil(col("count") * decimal_fraction).cast("bigint")
    )
    sizes, quotas = _collect_by_stratum(stratum_counts)

    hashed = trips.withColumns(
        {"_stratum": _stratum_index(), "_hash": row_hash(trips.columns)}
    )
    duplicates = count_duplicates(hashed.select("_stratum", "_hash")).filter(
        "copies > 1"
    )

    def random_score(copy_number: Column) -> Column:
        return deterministic_uniform(seed, "_hash", copy_number.cast("bigint"))

    while True:
        threshold = _lookup_by_stratum(
            [
                (k + margin * (k**0.5 + margin)) / max(n, 1)
                for n, k in zip(sizes, quotas, strict=True)
            ]
        )
        eligible_duplicates = explode_duplicates(duplicates).filter(
            random_score(col("copy_number")) < threshold
        )
        eligible_duplicates = eligible_duplicates.select(
            "_hash", lit(True).alias("_lucky")
        ).distinct()
        prefiltered = join_lookup(
            hashed, materialize(eligible_duplicates, "lucky-repeats"), "_hash"
        )
        prefiltered = prefiltered.filter(
            col("_lucky") | (random_score(lit(0)) < threshold)
        ).drop("_lucky")
        candidates = cut_lineage(
            explode_duplicates(count_duplicates(prefiltered))
            .withColumn("_draw", random_score(col("copy_number")))
            .filter(col("_draw") < threshold)
            .withColumn(
                "_block",
                floor(col("_draw") * _lookup_by_stratum(sizes) / MAX_BLOCK_ROWS),
            )
        )
        cutoffs = _find_cutoffs(candidates, _lookup_by_stratum(quotas))
        if cutoffs.quota == quotas:
            return _take_quota(candidates, cutoffs, ["_draw", *trips.columns]).select(
                trips.columns
            )
        margin = 2 * margin + 1


@dataclass(frozen=True)
class _Cutoffs:
    """Where each stratum's first ``quota`` rows end. All fields are 0 for one with too few rows."""

    quota: list[int]
    last_block: list[int]
    taken_from_last: list[int]
    largest_block: list[int]


def _find_cutoffs(df: DataFrame, quota: Column) -> _Cutoffs:
    """Find each stratum's cutoff from row counts per ``_stratum`` and ``_block``.

    ``_block`` is a coarse bucket of the sort order. ``quota`` may use the stratum's ``_size``.
    """
    stratum_window = Window.partitionBy("_stratum")
    cumulative_window = stratum_window.orderBy("_block")
    block_counts = df.groupBy("_stratum", "_block").count()
    block_counts = block_counts.withColumns(
        {
            "_size": F.sum("count").over(stratum_window),
            "_before": F.sum("count").over(cumulative_window) - col("count"),
            "_largest": F.max("count").over(cumulative_window),
        }
    )
    remaining_quota = quota - col("_before")
    cutoff_blocks = block_counts.filter(remaining_quota.between(1, col("count")))
    return _Cutoffs(
        *_collect_by_stratum(
            cutoff_blocks.select(
                "_stratum", quota, "_block", remaining_quota, "_largest"
            )
        )
    )


def _filter_to_cutoff_block(df: DataFrame, cutoffs: _Cutoffs) -> DataFrame:
    return df.filter(col("_block") <= _lookup_by_stratum(cutoffs.last_block))


def _take_quota(df: DataFrame, cutoffs: _Cutoffs, order_by: Sequence[str]) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("_stratum", "_block").orderBy(*order_by)
    )
    in_earlier_block = col("_block") < _lookup_by_stratum(cutoffs.last_block)
    return (
        _filter_to_cutoff_block(df, cutoffs)
        .withColumn("_place", row_number)
        .filter(
            in_earlier_block
            | (col("_place") <= _lookup_by_stratum(cutoffs.taken_from_last))
        )
    )


def _split_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Reassign ``_block`` by range partitioning on the full sort key, to handle a skewed minute.

    The input partition id breaks ties, so even identical rows are spread out. Range boundaries
    come from sampling, and the checkpoint prevents them from being resampled.
    """
    repartitioned = df.withColumn("_block", spark_partition_id()).repartitionByRange(
        "_stratum", *order_by, "_block"
    )
    return cut_lineage(repartitioned.withColumn("_block", spark_partition_id()))


def _stratum_index() -> Column:
    return (col("pickup_day_of_week") - 1) * 24 + col("pickup_hour")


def _collect_by_stratum(df: DataFrame) -> list[list[int]]:
    """Collect one row per ``_stratum`` into a list per column, with 0 for missing strata."""
    columns = [[0] * _NUM_STRATA for _ in df.columns[1:]]
    for stratum, *values in df.collect():
        for column, value in zip(columns, values, strict=True):
            column[stratum] = value
    return columns


def _lookup_by_stratum(values: Sequence[float]) -> Column:
    """Return an expression that indexes ``values`` by each row's stratum."""
    suffix = "D" if isinstance(values[0], float) else "L"
    return expr(
        f"array({', '.join(f'{value!r}{suffix}' for value in values)})[_stratum]"
    )


def _validate_fraction(fraction: float) -> float:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a sample fraction lies between 0 and 1, got {fraction}")
    return fraction
