"""Document quality filters based on tokenizer fertility, measured with public tokenizers.

Tokenizers are trained to encode prose efficiently. Markup, all-caps text and broken encodings need
more tokens per character or trigger byte fallback; lists and boilerplate use few distinct tokens.
Typical values depend on the language, so each language, or each script where the language is
unknown, gets its own acceptance bands, derived from the quartiles of all its documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from fareweather.llm import text_counts
from fareweather.llm.frames import materialise_and_join
from fareweather.llm.tasks import Columns, apply_arrow_udf
from fareweather.llm.vocabularies import Vocabulary
from fareweather.llm.words import (
    lengths_to_bounds,
    sanitise_texts,
    bounds_to_segment_ids,
    run_bounds,
    segment_sums,
)
from fareweather.session import materialize

_ENTROPY_WINDOW = 64
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class _MetricSpec:
    """Which bounds apply to a metric, and a standard deviation floor that filters out noise."""

    rejects_low: bool
    rejects_high: bool
    least_deviation: float


_METRIC_SPECS = {
    "chars_per_token": _MetricSpec(True, True, 0.08),
    "fallback_share": _MetricSpec(False, True, 0.01),
    "entropy": _MetricSpec(True, False, 0.01),
}


@dataclass(frozen=True)
class FertilityRules:
    """Thresholds for the base rules (length and repetition) and the acceptance bands.

    A band extends ``deviations`` estimated standard deviations from the median. A language or
    script only gets bands if at least ``least_documents`` of its documents pass the base rules.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    deviations: float = 5.0
    least_documents: int = 10


def evaluate_fertility(
    docs: DataFrame,
    vocabularies: Mapping[str, Vocabulary],
    rules: FertilityRules = FertilityRules(),
) -> DataFrame:
    """Compute fertility metrics for each document and flag outliers.

    Returns ``doc_id``, ``lang``, the metrics, ``base_failed``, ``outside`` and ``kept`` for each
    input row. The metrics are those of ``text_counts`` plus, for each vocabulary name ``a``:

    - ``a_chars_per_token``;
    - ``a_fallback_share``: the fraction of tokens that hold only some bytes of a character;
    - ``a_entropy``: the mean entropy of 64-token windows covering the text, normalised by the
      maximum possible. Unlike whole-text entropy, it does not grow with length.

    ``outside`` lists the metrics outside their bands; bounds are inclusive. A document whose
    language is null or has no bands falls back to its script's bands, and skips the band check if
    there are none. A null or empty text has null metrics and fails the base rules. Duplicate rows
    get the same result, and texts are deduplicated when computing the bands so that a heavily
    duplicated page does not bias them. Empty input produces empty output.
    """
    metric_specs = {
        f"{name}_{metric}": spec
        for name in vocabularies
        for metric, spec in _METRIC_SPECS.items()
    }
    schema = ", ".join(
        [text_counts.SCHEMA, *(f"{name} double" for name in metric_specs)]
    )
    base_failed = (col("n_words") < rules.least_words) | (
        100 * col("n_repeat_words") > rules.most_repeat_percent * col("n_words")
    )
    metrics_col = apply_arrow_udf(
        partial(_compute_metrics, dict(vocabularies)), schema, "text"
    )
    metrics_df = (
        docs.select(
            "doc_id",
            "lang",
            xxhash64("text").alias("content"),
            metrics_col.alias("found"),
        )
        .select("doc_id", "lang", "content", "found.*")
        .withColumn("base_failed", base_failed)
    )
    metrics_df = materialize(metrics_df, "fertility")
    bands_df = materialize(
        _compute_peer_bands(metrics_df.filter("NOT base_failed"), metric_specs, rules),
        "bands",
    )

    joined_df = metrics_df
    for join_key in "lang", "script":
        group_bands_df = bands_df.filter(col("kind") == join_key).select(
            "peers", "bands"
        )
        joined_df = materialise_and_join(
            joined_df,
            group_bands_df.toDF(join_key, f"{join_key}_bands"),
            join_key,
            "left",
        )

    def flag_outlier(name: str) -> Column:
        band = try_element_at(coalesce("lang_bands", "script_bands"), lit(name))
        return when((col(name) < band["low"]) | (col(name) > band["high"]), name)

    outlier_metrics = array_compact(array(*map(flag_outlier, metric_specs)))
    return joined_df.select(
        *metrics_df.drop("content").columns, outlier_metrics.alias("outside")
    ).withColumn("kept", ~col("base_failed") & (size("outside") == 0))


def _compute_peer_bands(
    metrics_df: DataFrame,
    metric_specs: Mapping[str, _MetricSpec],
    rules: FertilityRules,
) -> DataFrame:
    """Return a map from metric to ``low`` and ``high`` bounds for each (``kind``, ``peers``) group.

    Values are rounded to three decimals, so quartiles come from a small histogram of all documents.
    """
    histogram_df = (
        metrics_df.select("lang", "script", "content", *metric_specs)
        .distinct()
        .unpivot(list(metric_specs), ["lang", "script"], "kind", "peers")
        .unpivot(["kind", "peers"], list(metric_specs), "measure", "value")
        .dropna()
        .groupBy("kind", "peers", "measure", F.round("value", 3).alias("value"))
        .count()
    )
    group_window = Window.partitionBy("kind", "peers", "measure")
    cumulative_share = F.sum("count").over(group_window.orderBy("value")) / F.sum(
        "count"
    ).over(group_window)
    q1, median, q3 = (
        F.min(when(col("share") >= quantile, col("value")))
        for quantile in (0.25, 0.5, 0.75)
    )
    stats_df = (
        histogram_df.withColumn("share", cumulative_share)
        .groupBy("kind", "peers", "measure")
        .agg(
            F.sum("count").alias("documents"),
            median.alias("median"),
            ((q3 - q1) / _IQR_PER_STDDEV).alias("deviation"),
        )
        .filter(col("documents") >= rules.least_documents)
    )

    def build_band(name: str, spec: _MetricSpec) -> Column:
        half_width = rules.deviations * greatest("deviation", lit(spec.least_deviation))
        low = when(lit(spec.rejects_low), col("median") - half_width)
        high = when(lit(spec.rejects_high), col("median") + half_width)
        return when(
            col("measure") == name, struct(low.alias("low"), high.alias("high"))
        )

    entry = struct(
        "measure", coalesce(*(build_band(*item) for item in metric_specs.items()))
    )
    return stats_df.groupBy("kind", "peers").agg(
        map_from_entries(collect_list(entry)).alias("bands")
    )


def _compute_metrics(
    vocabularies: Mapping[str, Vocabulary], texts: pa.Array
) -> Columns:
    texts = sanitise_texts(texts)
    columns = dict(text_counts.count(texts))
    for name, vocabulary in vocabularies.items():
        encoder = vocabulary.encoder()
        encoded = encoder.encode(texts)
        token_counts = np.diff(encoded.id_bounds)
        is_fallback = np.zeros(
            max([encoded.ids.max(initial=0), *encoder.fallback_ids]) + 1, bool
        )
        is_fallback[encoder.fallback_ids] = True
        metrics = {
            "chars_per_token": pc.utf8_length(texts).to_numpy() / token_counts.clip(1),
            "fallback_share": segment_sums(is_fallback[encoded.ids], encoded.id_bounds)
            / token_counts.clip(1),
            "entropy": _window_entropy(encoded.ids, encoded.id_bounds),
        }
        columns |= {
            f"{name}_{metric}": pa.array(metrics[metric], mask=token_counts == 0)
            for metric in metrics
        }
    return columns


def _window_entropy(token_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each text's mean normalised entropy over fixed-size token windows.

    Windows are consecutive, except that the last is aligned to the end of the text and may overlap
    the previous one. A text shorter than the window size is treated as a single window.
    """
    token_counts = np.diff(bounds)
    window_counts = np.where(
        token_counts < _ENTROPY_WINDOW, 0, -(-token_counts // _ENTROPY_WINDOW)
    )
    window_bounds = lengths_to_bounds(window_counts)
    row_ids = bounds_to_segment_ids(window_bounds)
    starts = (
        bounds[row_ids]
        + (np.arange(len(row_ids)) - window_bounds[row_ids]) * _ENTROPY_WINDOW
    )
    starts = np.minimum(starts, bounds[row_ids + 1] - _ENTROPY_WINDOW)
    entropies = np.zeros(len(token_counts))
    if len(starts):
        full_windows = np.lib.stride_tricks.sliding_window_view(
            token_ids, _ENTROPY_WINDOW
        )[starts]
        entropies += np.bincount(
            row_ids, _normalised_entropy(full_windows), len(token_counts)
        ) / window_counts.clip(1)
    for row_id in np.flatnonzero((token_counts > 1) & (window_counts == 0)):
        entropies[row_id] = _normalised_entropy(
            token_ids[None, bounds[row_id] : bounds[row_id + 1]]
        )[0]
    return entropies


def _normalised_entropy(windows: np.ndarray) -> np.ndarray:
    """Return each row's entropy divided by the maximum, that of a row of all-distinct values."""
    n_windows, width = windows.shape
    sorted_windows = np.sort(windows, axis=1)
    row_ids, col_ids = np.nonzero(sorted_windows[:, 1:] == sorted_windows[:, :-1])
    repeat_bounds = run_bounds(row_ids, sorted_windows[row_ids, col_ids])
    frequencies = np.diff(repeat_bounds) + 1
    repeat_penalty = np.bincount(
        row_ids[repeat_bounds[:-1]], frequencies * np.log(frequencies), n_windows
    )
    return 1 - repeat_penalty / (width * np.log(width))
