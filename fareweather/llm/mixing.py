"""Mix data sources with weights that vary over training, using only built-in Spark functions.

A schedule lists a source's weight at evenly spaced points from the start of training to the end,
with linear interpolation in between. Its integral is the source's overall weight and determines
its target word count. Each source's documents form a stream, shuffled by hash and repeated until
the target is reached. The fraction of the stream consumed by time ``t`` equals the fraction of the
integral up to ``t``, and a document's position is the time at which its midpoint is consumed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fareweather.llm.frames import materialise_and_join, row_struct
from fareweather.llm.words import WORD_PATTERN
from fareweather.session import materialize

Schedule = Sequence[float]

# Overall weights 3, 1 and 2: the first source decays over training while the other two ramp up.
DECAYING_LEAD_SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.5, 2.0, 2.5))


@dataclass(frozen=True)
class MixConfig:
    """Data mixing configuration. The total word budget is ``budget`` times the corpus word count.

    ``schedules`` is either a mapping from source name to schedule, which excludes unlisted sources,
    or a list assigned round-robin to the sources in code point order, nulls last. Each source is
    capped at ``max_epochs`` times its size; the excess is redistributed to the others by weight.
    """

    schedules: Sequence[Schedule] | Mapping[str | None, Schedule] = (
        DECAYING_LEAD_SCHEDULES
    )
    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        schedules = (
            self.schedules.values()
            if isinstance(self.schedules, Mapping)
            else self.schedules
        )
        if not schedules or not all(
            weights and min(weights) >= 0 for weights in schedules
        ):
            raise ValueError(
                "a mix needs schedules, each with weights that are not negative"
            )
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs a budget that is not negative and at least one epoch"
            )


def allocate_word_budget(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the sampled word count (``taken``) and training ``positions`` for each input row.

    The other columns are ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``.
    Documents are sampled whole, once per position between 0 and 1, so a source's total ``taken``
    is within half a document of its ``target``. Null is treated as a regular source. A null or
    empty text has size 0 and is never sampled. Duplicate rows are all counted. Empty input
    produces empty output.
    """
    sizes_df = materialize(docs.select("doc_id", *_sampling_columns(config)), "sizes")
    return _assign_positions(sizes_df, config).select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        "positions",
    )


def build_curriculum(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return ``docs`` in training order, with one row per position from ``allocate_word_budget``.

    Ties on position are broken by source and then by document hash.
    """
    return (
        _assign_positions(docs.select(row_struct(), *_sampling_columns(config)), config)
        .select("row", "origin", "draw", explode("positions").alias("position"))
        .orderBy("position", "origin", "draw")
        .select("row.*")
    )


def _sampling_columns(config: MixConfig) -> list[Column]:
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN))
    return [
        # Wrap the source in a struct to make it a null-safe join key.
        struct(col("source").alias("source")).alias("origin"),
        word_count.cast("long").alias("size"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
    ]


def _assign_positions(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add each document's ``positions``, and its source's ``source_size`` and ``target``.

    Running sums are computed in hash buckets, several per shuffle partition, so that a large
    source does not cause skew.
    """
    n_partitions = int(sizes_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes_df = sizes_df.withColumn(
        "part", shiftright("draw", 64 - (8 * n_partitions).bit_length())
    )
    buckets_df = materialize(
        sizes_df.groupBy("origin", "part").agg(F.sum("size").alias("size")), "parts"
    )
    sources_df = _with_source_targets(
        buckets_df.groupBy("origin").agg(F.sum("size").alias("source_size")), config
    )
    bucket_offset = _exclusive_running_sum(
        "size", Window.partitionBy("origin").orderBy("part")
    )
    offsets_df = buckets_df.select("origin", "part", bucket_offset.alias("part_start"))

    offset_in_bucket = _exclusive_running_sum(
        "size", Window.partitionBy("origin", "part").orderBy("draw")
    )
    midpoint = col("part_start") + offset_in_bucket + col("size") / 2
    midpoints_df = materialise_and_join(
        sizes_df, offsets_df, ["origin", "part"]
    ).withColumn("middle", midpoint)

    def compute_position(epoch: int) -> Column:
        stream_offset = col("middle") + epoch * col("source_size")
        is_sampled = (col("size") > 0) & (stream_offset < col("target"))
        return when(
            is_sampled,
            _schedule_inverse_cdf(
                try_divide(stream_offset, col("target")), col("schedule")
            ),
        )

    positions = array_compact(array(*map(compute_position, range(config.max_epochs))))
    return materialise_and_join(midpoints_df, sources_df, "origin").withColumn(
        "positions", positions
    )


def _with_source_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``schedule`` and its ``target`` word count, allocated by water-filling.

    Sources reach their caps in order of cap-to-weight ratio. Treating each prefix of that order as
    capped gives a candidate level (words per unit weight) for the rest, and the highest candidate
    is the solution. The unpartitioned windows only process one row per source.
    """
    weight = col("schedule.weight")
    cap = when(weight > 0, config.max_epochs * col("source_size")).otherwise(0)
    saturation_window = Window.orderBy(try_divide(cap, weight), "origin")
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = config.budget * F.sum("source_size").over(
        full_window
    ) - _exclusive_running_sum(cap, saturation_window)
    remaining_weight = F.sum(weight).over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = coalesce(F.max("level").over(full_window), lit(0.0))
    return (
        sources_df.withColumn(
            "schedule", _get_source_schedule(col("origin.source"), config)
        )
        .withColumn("level", try_divide(remaining_words, remaining_weight))
        .select(
            "origin",
            "source_size",
            "schedule",
            least(cap, weight * level).alias("target"),
        )
    )


def _get_source_schedule(source: Column, config: MixConfig) -> Column:
    if isinstance(config.schedules, Mapping):
        schedule_cases = (
            when(source.eqNullSafe(lit(name)), _integrate_schedule(weights))
            for name, weights in config.schedules.items()
        )
        return coalesce(*schedule_cases, _integrate_schedule([0.0]))
    schedule_index = (
        row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    ) % len(config.schedules)
    return get(array(*map(_integrate_schedule, config.schedules)), schedule_index)


def _integrate_schedule(schedule: Schedule) -> Column:
    """Return a struct of ``knots``, cumulative ``areas`` at unit spacing, and mean ``weight``."""
    knots = [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)
    areas = list(accumulate(((a + b) / 2 for a, b in pairwise(knots)), initial=0.0))
    return struct(
        lit(knots).alias("knots"),
        lit(areas).alias("areas"),
        lit(areas[-1] / (len(knots) - 1)).alias("weight"),
    )


def _schedule_inverse_cdf(fraction: Column, schedule: Column) -> Column:
    """Return the time in [0, 1] when the schedule's integral reaches ``fraction`` of its total."""
    knots = schedule["knots"]
    areas = schedule["areas"]
    n_segments = size(knots) - 1
    target_area = fraction * get(areas, n_segments)
    segment = size(F.filter(areas, lambda area: area < target_area)) - 1
    residual = target_area - get(areas, segment)
    weight = get(knots, segment)
    slope = get(knots, segment + 1) - weight
    # Solve weight * x + slope * x^2 / 2 = residual, using the form that also holds for zero slope.
    sqrt_discriminant = sqrt(greatest(weight * weight + 2 * slope * residual, lit(0.0)))
    return (segment + try_divide(2 * residual, weight + sqrt_discriminant)) / n_segments


def _exclusive_running_sum(value: Column | str, window: Window) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_window), lit(0))
