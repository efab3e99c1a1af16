"""Context-aware toxicity scoring based on a lexicon of abusive terms.

Each word gets the weight of the lexicon term it matches, allowing for misspellings. Context then
distinguishes use from mention: quotation marks and reported-speech cues lower the weight, and
second-person cues raise it. Hits within a window of words are combined as independent
probabilities (noisy-OR), and a document's score is the maximum over its windows. Labelled examples
can calibrate that score using the total hit weight and the text length, for example when an
isolated term in a long text is usually harmless.
"""

from __future__ import annotations

import math
import operator
import re
import string
from bisect import bisect
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    exp,
    explode,
    length,
    lit,
    log,
    log1p,
    substring,
    when,
    xxhash64,
)

from fareweather.errors import DataCheckError
from fareweather.functions.numbers import clamp, total
from fareweather.llm.frames import materialise_and_join, row_struct
from fareweather.llm.lexicon import STEM_WILDCARD, Lexicon
from fareweather.llm.tasks import Columns, apply_arrow_udf, flat_map_batches
from fareweather.llm.words import WordBatch, combine_hashes, sanitise_texts, run_bounds
from fareweather.session import materialize, passing_tables

THRESHOLD = 0.5

# Second-person and reported-speech cue words in English, German, French and Spanish.
SECOND_PERSON_CUES = frozenset(
    "you your yourself du dich dir tu toi vous tú eres usted".split()
)
REPORTED_SPEECH_CUES = frozenset(
    "said says wrote called quoted word term insult slur sagte nannte wort dit appelé mot dijo "
    "llamó palabra".split()
)

# These characters can substitute for letters inside a word, as in "tr@sh".
_OBFUSCATION_CHARS = "@$*!"
_SEPARATORS = bytes(set(string.punctuation.encode()) - set(_OBFUSCATION_CHARS.encode()))
_NON_ASCII_SEPARATOR_PATTERN = r"[^\P{P}\x00-\x7F]|[^\P{S}\x00-\x7F]|[^\P{Z}\x00-\x7F]"
_QUOTATION_PATTERN = re.compile(
    rb"""(?m)"[^"\n]*"|^>.*|(?<![\w\x80-\xff])'[^'\n]*'(?![\w\x80-\xff])"""
)

# Priors: one word in a thousand is abusive, and most texts containing such a word are toxic.
_PRIOR_LOG_ODDS = math.log(1e-3)
_PURITY = 0.95
_MIN_WEIGHT = 0.2
_STEM_LENGTHS = range(4, 9)
# These limits bound the size of a learned lexicon, which is broadcast in full to every task.
_MOST_ENTRIES, _MOST_LETTERS = 1_000_000, 64
_MAX_PROBABILITY = 0.999
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ContextConfig:
    """Settings for weighting lexicon hits by their context.

    Cues apply within ``cue_words`` of a hit, and hits are combined within ``window_words``. A hit's
    weight is multiplied by ``quoted`` inside a quotation and by ``reported`` near a reported-speech
    cue. If neither applies, a hit near a second-person cue counts as ``addressed`` hits.
    """

    cue_words: int = 4
    window_words: int = 100
    quoted: float = 0.15
    reported: float = 0.4
    addressed: float = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over four features, with ``calibration`` as the coefficients.

    The features are the log odds of the highest window score, log1p of the total hit weight, log1p
    of the word count, and an intercept. The default coefficients give the highest window score.
    """

    lexicon: Lexicon
    context: ContextConfig = ContextConfig()
    calibration: tuple[float, ...] = (1.0, 0.0, 0.0, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_hits`` and ``n_mentions`` for each document.

    ``n_mentions`` counts the hits that are quoted or reported. Null texts, empty texts and texts
    with no hits score 0. The score depends only on the text, so duplicate rows score the same.
    Empty input produces empty output.
    """
    return docs.select("doc_id", _hits_column(model)).select(
        "doc_id", _score_column(model).alias("score"), "hits.n_hits", "hits.n_mentions"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows of ``docs`` that score below 0.5, including those with null or empty text."""
    return (
        docs.select(row_struct(), _hits_column(model))
        .filter(_score_column(model) < THRESHOLD)
        .select("row.*")
    )


def train_model(
    docs: DataFrame,
    labels: DataFrame,
    context: ContextConfig = ContextConfig(),
    max_examples: int = 100_000,
) -> ToxicityModel:
    """Learn the words and stems that predict the ``toxic`` label, then calibrate the model.

    Trains on at most ``max_examples`` labelled ids, sampled by hash. Null ids and labels are
    ignored, and an id with conflicting labels is treated as toxic. The lexicon is empty unless both
    classes are present. A word's evidence is its number of distinct contexts in toxic documents, so
    duplicates of one document do not inflate the weights of its words. Words longer than 64
    characters are not learned as terms, but are still scored normally.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples_df = materialise_and_join(
        docs.select("doc_id", "text"), sampled_labels, "doc_id"
    )
    with passing_tables():
        model = ToxicityModel(
            _learn_lexicon(examples_df.select("text", "toxic")), context
        )
    features_df = (
        examples_df.select("doc_id", "toxic", _hits_column(model))
        .filter("hits.n_hits > 0")
        .groupBy("doc_id")
        .agg(
            F.max(array(col("toxic").cast("double"), *_feature_columns())).alias(
                "values"
            )
        )
    )
    training_data = np.array(sorted(row.values for row in features_df.collect()))
    if not len(training_data):
        return model
    return replace(
        model,
        calibration=_fit_calibration(
            model.calibration, training_data[:, 1:], training_data[:, 0]
        ),
    )


def _fit_calibration(
    prior: Sequence[float], features: np.ndarray, toxic: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with Newton's method, L2-regularized towards ``prior``."""
    coefficients = np.array(prior)
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (toxic - probabilities) - (coefficients - prior)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1, 2 * np.abs(step).max())
    return tuple(coefficients.tolist())


def _learn_lexicon(examples_df: DataFrame) -> Lexicon:
    word_counts = (
        flat_map_batches(
            examples_df,
            _extract_word_occurrences,
            "word string, context long, clean long",
        )
        .filter(length("word") <= _MOST_LETTERS)
        .groupBy("word")
        .agg(count_distinct("context").alias("toxic"), F.sum("clean").alias("clean"))
    )
    word_counts = materialize(word_counts, "word-evidence")
    toxic_total, clean_total = word_counts.agg(total("toxic"), total("clean")).first()
    if not toxic_total or not clean_total:
        return Lexicon({})

    weight = _term_weight(toxic_total / (toxic_total + clean_total)).alias("weight")
    stems = array(
        *(when(length("word") >= n, substring("word", 1, n)) for n in _STEM_LENGTHS)
    )
    # Pool counts by stem: words too rare to classify individually can still identify a toxic stem.
    stem_counts = (
        word_counts.filter(weight < _PURITY)
        .select(explode(array_compact(stems)).alias("stem"), "toxic", "clean")
        .groupBy(concat("stem", lit(STEM_WILDCARD)).alias("word"))
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            count("*").alias("n"),
        )
        .filter("n > 1")
        .drop("n")
    )
    weights_df = word_counts.unionByName(stem_counts).select("word", weight)
    terms = dict(_collect_sorted(weights_df.filter(col("weight") >= _MIN_WEIGHT)))

    broadcast_lexicon = examples_df.sparkSession.sparkContext.broadcast(Lexicon(terms))
    match = apply_arrow_udf(
        lambda words: {"weight": broadcast_lexicon.value.weigh(words)},
        "weight double",
        "word",
    )
    false_positives = (
        word_counts.filter("clean > toxic").filter(match["weight"] > 0).select("word")
    )
    return Lexicon(
        terms, frozenset(word for (word,) in _collect_sorted(false_positives))
    )


def _term_weight(toxic_fraction: float) -> Column:
    """Return the posterior probability that a word is abusive, times its toxic occurrence rate."""
    purity = max(_PURITY, (1 + toxic_fraction) / 2)
    log_odds = (
        _PRIOR_LOG_ODDS
        + col("toxic") * math.log(purity / toxic_fraction)
        + col("clean") * math.log((1 - purity) / (1 - toxic_fraction))
    )
    return col("toxic") / (col("toxic") + col("clean")) / (1 + exp(-log_odds))


def _collect_sorted(df: DataFrame) -> list[Row]:
    df = materialize(df, "lexicon")
    if df.count() > _MOST_ENTRIES:
        raise DataCheckError(f"the lexicon would have over {_MOST_ENTRIES} entries")
    return sorted(df.collect())


def _hits_column(model: ToxicityModel) -> Column:
    broadcast_lexicon = SparkSession.active().sparkContext.broadcast(model.lexicon)
    schema = (
        "worst_window double, weight double, n_words long, n_hits long, n_mentions long"
    )
    return apply_arrow_udf(
        partial(_find_hits, broadcast_lexicon, model.context), schema, "text"
    ).alias("hits")


def _feature_columns() -> list[Column]:
    max_score = clamp(col("hits.worst_window"), 1 - _MAX_PROBABILITY, _MAX_PROBABILITY)
    return [
        log(max_score / (1 - max_score)),
        log1p("hits.weight"),
        log1p("hits.n_words"),
        lit(1.0),
    ]


def _score_column(model: ToxicityModel) -> Column:
    log_odds = sum(map(operator.mul, _feature_columns(), model.calibration))
    return when(col("hits.n_hits") > 0, 1 / (1 + exp(-log_odds))).otherwise(0.0)


def _tokenize_and_normalise(texts: pa.Array) -> tuple[WordBatch, pa.Array]:
    """Return the word batch and its distinct words, lowercased and trimmed of obfuscation characters."""
    texts = pc.replace_substring_regex(sanitise_texts(texts), "[“”„«»]", '"')
    words = WordBatch.of(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " "),
        _SEPARATORS,
    )
    return words, pc.utf8_lower(pc.ascii_trim(words.distinct, _OBFUSCATION_CHARS))


def _extract_word_occurrences(texts: pa.Array, toxic: pa.Array) -> Columns:
    """Return each word's first context hash per toxic text, and how many clean texts contain it."""
    words, normalised_words = _tokenize_and_normalise(texts)
    dict_encoded = normalised_words.dictionary_encode()
    word_ids = dict_encoded.indices.to_numpy()[words.ids]
    _, first_positions = np.unique(words.text_of << 32 | word_ids, return_index=True)
    is_toxic = toxic.to_numpy(False)[words.text_of[first_positions]]
    positions = first_positions[is_toxic]
    prev_positions = np.where(
        positions > words.bounds[words.text_of[positions]], positions - 1, positions
    )
    next_positions = np.where(
        positions + 1 < words.bounds[words.text_of[positions] + 1],
        positions + 1,
        positions,
    )
    context_hashes = combine_hashes(
        words.hashes[prev_positions], words.hashes[next_positions]
    ).view(np.int64)
    clean_counts = np.bincount(word_ids[first_positions[~is_toxic]])
    clean_word_ids = np.flatnonzero(clean_counts)
    return {
        "word": dict_encoded.dictionary.take(
            np.concatenate([word_ids[positions], clean_word_ids])
        ),
        "context": pa.concat_arrays(
            [pa.array(context_hashes), pa.nulls(len(clean_word_ids), pa.int64())]
        ),
        "clean": np.concatenate(
            [np.zeros_like(positions), clean_counts[clean_word_ids]]
        ),
    }


def _find_hits(lexicon: Broadcast, context: ContextConfig, texts: pa.Array) -> Columns:
    words, normalised_words = _tokenize_and_normalise(texts)
    weights = lexicon.value.weigh(normalised_words)
    hits = np.flatnonzero((weights > 0)[words.ids])
    row_indices = words.text_of[hits]

    def is_near(cues: frozenset[str]) -> np.ndarray:
        cue_positions = np.flatnonzero(
            pc.is_in(normalised_words, pa.array(cues)).to_numpy(False)[words.ids]
        )
        low = np.maximum(hits - context.cue_words, words.bounds[row_indices])
        high = np.minimum(hits + context.cue_words + 1, words.bounds[row_indices + 1])
        return np.searchsorted(cue_positions, low) < np.searchsorted(
            cue_positions, high
        )

    is_quoted = _are_quoted(words, hits)
    is_reported = is_near(REPORTED_SPEECH_CUES)
    is_mention = is_quoted | is_reported
    hit_probs = (
        weights[words.ids[hits]]
        * context.quoted**is_quoted
        * context.reported**is_reported
    )
    hit_multipliers = np.where(
        is_near(SECOND_PERSON_CUES) & ~is_mention, context.addressed, 1.0
    )
    non_toxic_probs = np.append((1 - hit_probs) ** hit_multipliers, 1.0)

    window_ends = np.minimum(hits + context.window_words, words.bounds[row_indices + 1])
    windows = np.column_stack(
        [np.arange(len(hits)), np.searchsorted(hits, window_ends)]
    )
    scores = np.zeros(len(texts))
    np.maximum.at(
        scores,
        row_indices,
        1 - np.multiply.reduceat(non_toxic_probs, windows.ravel())[::2],
    )
    return {
        "worst_window": scores,
        "weight": np.bincount(row_indices, hit_probs * hit_multipliers, len(texts)),
        "n_words": words.counts,
        "n_hits": np.bincount(row_indices, minlength=len(texts)),
        "n_mentions": np.bincount(row_indices[is_mention], minlength=len(texts)),
    }


def _are_quoted(words: WordBatch, hits: np.ndarray) -> np.ndarray:
    """Return a mask of the hits inside a single-line quotation or on a line starting with ">"."""
    is_quoted = np.zeros(len(hits), bool)
    row_indices = words.text_of[hits]
    for start, end in pairwise(run_bounds(row_indices)):
        text_start, text_end = words.text_starts[
            row_indices[start] : row_indices[start] + 2
        ]
        matches = _QUOTATION_PATTERN.finditer(words.data[text_start:text_end].tobytes())
        quote_bounds = [
            text_start + offset for match in matches for offset in match.span()
        ]
        is_quoted[start:end] = [
            bisect(quote_bounds, word_start) % 2
            for word_start in words.starts[hits[start:end]]
        ]
    return is_quoted
