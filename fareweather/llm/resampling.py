"""Select documents similar to a target corpus with importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a distribution over hashed unigrams and bigrams.
A document's importance weight is the ratio of its likelihoods under the two models. Adding Gumbel
noise to the log weights and taking the top k samples k documents without replacement, in
proportion to their weights.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, greatest, lit, log, when

from fareweather.functions.numbers import deterministic_uniform
from fareweather.llm.frames import numbered
from fareweather.llm.tasks import Columns, apply_arrow_udf, map_partitions
from fareweather.llm.words import WordBatch, ngram_hashes
from fareweather.session import materialize

NUM_BUCKETS = 1 << 17

_PUNCTUATION = string.punctuation.encode()
_MIN_UNIFORM_VALUE = 2.0**-54


def ngram_counts(docs: DataFrame, buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts in ``docs``.

    Tokenization is case-sensitive and treats a run of ASCII punctuation as a separate word. Each
    task emits at most one count per bucket, regardless of its input size.
    """
    partial_counts = map_partitions(
        docs.select("text"),
        partial(_count_partition_ngrams, buckets),
        "bucket int, ngrams long",
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["ngrams"].to_numpy()
    return counts


def compute_log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, smoothing: float = 10.0
) -> np.ndarray:
    """Return each bucket's log probability ratio of the target model to the raw model.

    Both models get the same additive smoothing on the target's scale, so buckets with too little
    target data stay near 0. Returns all zeros if the target or raw corpus is empty.
    """
    if not raw_counts.any():
        return np.zeros(len(raw_counts))
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return np.log((target_counts + smoothing) / (expected_counts + smoothing))


def resample(
    docs: DataFrame, ratios: np.ndarray, fraction: float, seed: int = 0
) -> DataFrame:
    """Rank documents by Gumbel-perturbed log weight and flag the top ``fraction`` as kept.

    Returns ``doc_id``, ``n_ngrams``, ``log_weight``, ``gumbel_key``, ``rank`` (1-based) and ``kept``
    for each row. The sample size is exact, rounded to the nearest row. A text that is null or has
    no words gets log weight 0 and a null key, and ranks last. Ties are broken by ascending id,
    nulls first; duplicate rows get consecutive ranks. Empty input produces empty output.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share to keep lies between 0 and 1, got {fraction}")
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(ratios)
    weight = apply_arrow_udf(
        partial(_compute_log_weights, broadcast_ratios),
        "n_ngrams long, log_weight double",
        "text",
    )
    uniform_draw = greatest(
        deterministic_uniform(seed, "doc_id", "text"), lit(_MIN_UNIFORM_VALUE)
    )
    gumbel_key = when(
        col("weight.n_ngrams") > 0, col("weight.log_weight") - log(-log("draw"))
    )
    keyed_df = docs.select(
        "doc_id", weight.alias("weight"), uniform_draw.alias("draw")
    ).select("doc_id", "weight.*", gumbel_key.alias("gumbel_key"))
    keyed_df = materialize(keyed_df, "gumbel-keys")
    sample_size = round(fraction * keyed_df.count())
    # Rank with a range sort and per-partition counts; a limit would pull all k rows into one task.
    return numbered(keyed_df.orderBy(desc_nulls_last("gumbel_key"), "doc_id")).select(
        "row.*",
        (col("number") + 1).alias("rank"),
        (col("number") < sample_size).alias("kept"),
    )


def _bucket_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source row index of every unigram and bigram."""
    words = WordBatch.of(texts, marks=_PUNCTUATION)
    bigram_starts = words.ngram_starts(2)
    hashes = np.concatenate(
        [words.hashes, ngram_hashes(words.hashes, 2)[bigram_starts]]
    )
    row_indices = np.concatenate([words.text_of, words.text_of[bigram_starts]])
    return (hashes % np.uint64(buckets)).view(np.int64), row_indices


def _count_partition_ngrams(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        counts += np.bincount(
            _bucket_ngrams(batch["text"], buckets)[0], minlength=buckets
        )
    nonempty_buckets = np.flatnonzero(counts)
    yield {"bucket": nonempty_buckets, "ngrams": counts[nonempty_buckets]}


def _compute_log_weights(ratios: Broadcast, texts: pa.Array) -> Columns:
    bucket_ids, row_indices = _bucket_ngrams(texts, len(ratios.value))
    return {
        "n_ngrams": np.bincount(row_indices, minlength=len(texts)),
        "log_weight": np.bincount(row_indices, ratios.value[bucket_ids], len(texts)),
    }
