"""Exact substring deduplication across documents, using a compacted de Bruijn graph.

Every window of ``k`` words is an edge, and a document is a walk along these edges.

1. Identical windows have the same minimiser: the minimum hash of their shorter n-grams. Only spans
   whose minimisers occur in at least two documents can contain a repeat. The rest of the corpus,
   usually most of it, is left out of the graph, as are later copies of identical spans.
2. Grouping by edge finds the junctions, where walks merge or fork.
3. Joining the walks with the junctions splits them into maximal nonbranching paths. All edges of a
   path occur in exactly the same places, so one row represents them all.
4. Each path's words are read back from its source offsets. It counts as repeated only if they have
   the same SHA-256 in an earlier document, so edge hash collisions never cause a removal.

Edges and paths are aggregated only with min and max, which are combined map-side before the
shuffle, so a span can occur in any fraction of the documents without causing skew.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    unhex,
    when,
)

from fareweather.llm.frames import (
    DOCUMENT_KEY_TYPE,
    document_key,
    materialise_and_join,
    row_struct,
)
from fareweather.llm.tasks import Columns, apply_arrow_udf, flat_map_batches
from fareweather.llm.words import (
    WordBatch,
    lengths_to_bounds,
    ngram_hashes,
    concat_ranges,
    run_bounds,
    strings_from_offsets,
    segment_sums,
    rolling_min,
)
from fareweather.session import materialize, passing_tables

WINDOW_WORDS = 50

# A span covers a document's windows ``[first, end)``, each indexed by its first word.
_SPAN_SCHEMA = f"key {DOCUMENT_KEY_TYPE}, first int, end int"


def find_repeated_spans(docs: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Find word ranges ``[start, end)`` of ``doc_id`` that occur in an earlier ``source_doc_id``.

    Spans have at least ``k`` words and may overlap. Together they cover every window of ``k``
    words that also occurs in a document with a smaller id.
    """
    return _find_repeated_windows(docs, k).select(
        "key.doc_id",
        col("first").alias("start"),
        (col("end") + k - 1).alias("end"),
        "source_doc_id",
    )


def remove_repeated_spans(docs: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_removed``, and the ``text`` without repeated spans.

    Windows are judged on the input. A word goes with the white space after it; all else stays as
    it is, and so does a null text. Repeats within one document stay. Rows that share an id are
    not earlier than each other, and a row with a null id neither loses words nor takes any.
    No rows give no rows.
    """
    return _with_deduplicated_text(docs, k).select("row.doc_id", "cut.*")


def deduplicate_substrings(docs: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Rewrite texts as in ``remove_repeated_spans``, dropping documents that lose every word."""
    return (
        _with_deduplicated_text(docs, k)
        .filter("cut.n_removed = 0 OR cut.n_removed < cut.n_words")
        .select(col("row").withField("text", col("cut.text")).alias("row"))
        .select("row.*")
    )


def _with_deduplicated_text(docs: DataFrame, k: int) -> DataFrame:
    keyed = docs.select(row_struct(), document_key().alias("key"))
    deduplicated = apply_arrow_udf(
        partial(_remove_windows, k),
        "n_words long, n_removed long, text string",
        "row.text",
        "firsts",
        "ends",
    )
    with_spans = materialise_and_join(
        keyed, _merge_adjacent_spans(_find_repeated_windows(docs, k)), "key", "left"
    )
    return with_spans.select("row", deduplicated.alias("cut"))


def _find_repeated_windows(docs: DataFrame, k: int) -> DataFrame:
    """Return disjoint spans of windows that also occur in an earlier ``source_doc_id``."""
    if k < 1:
        raise ValueError(f"a window has at least one word, got {k}")
    is_repeat = coalesce(col("source_doc_id") < col("key.doc_id"), lit(False))
    columns = "key", "first", "end", "source_doc_id"
    with passing_tables() as materialise_result:
        walks = _with_source_doc_id(_build_candidate_walks(docs, k))
        paths = _with_source_doc_id(
            _build_nonbranching_paths(walks.filter(~is_repeat), k)
        )
        spans = walks.select(*columns).union(paths.select(*columns))
        return materialise_result(spans.filter(is_repeat), "repeats")


def _build_candidate_walks(docs: DataFrame, k: int) -> DataFrame:
    """Return spans that may contain a repeat, with their ``words``, ``digest`` and ``walk`` id."""
    texts = docs.filter(isnotnull("doc_id")).select(document_key().alias("key"), "text")
    schema = f"minimiser long, {_SPAN_SCHEMA}"
    runs = materialize(
        flat_map_batches(texts, partial(_minimiser_runs, k), schema), "minimisers"
    )
    # A range sort keeps equal minimisers adjacent while spreading a hot key over many tasks.
    sorted_runs = runs.orderBy("minimiser", "key.doc_id")
    spans = _merge_adjacent_spans(
        flat_map_batches(sorted_runs, _filter_cross_document_runs, _SPAN_SCHEMA)
    )
    walks = flat_map_batches(
        materialise_and_join(texts, spans, "key"),
        partial(_extract_span_words, k),
        f"{_SPAN_SCHEMA}, words string",
    )
    id_cols = {"digest": _digest("words"), "walk": monotonically_increasing_id()}
    return materialize(walks.withColumns(id_cols), "walks")


def _build_nonbranching_paths(walks: DataFrame, k: int) -> DataFrame:
    """Split the walks at every junction and compute the ``digest`` of each path's words."""
    edges = flat_map_batches(
        walks.select("walk", "words"),
        partial(_explode_walk_edges, k),
        "walk long, step int, edge long, before long, after long",
    )
    junctions = (
        edges.groupBy("edge")
        .agg(
            (F.min("before") != F.max("before")).alias("merges"),
            (F.min("after") != F.max("after")).alias("forks"),
        )
        .filter("merges OR forks")
    )
    split_points = (
        materialise_and_join(edges, junctions, "edge")
        .groupBy("walk")
        .agg(
            array_union(
                collect_set(when(col("merges"), col("step"))),
                collect_set(when(col("forks"), col("step") + 1)),
            ).alias("cuts")
        )
    )
    endpoints = array(lit(0), col("end") - col("first"))
    path_bounds = sort_array(array_union(endpoints, coalesce("cuts", endpoints)))
    with_splits = materialise_and_join(walks, split_points, "walk", "left")
    paths = flat_map_batches(
        with_splits.select("key", "first", "words", path_bounds.alias("borders")),
        partial(_split_walks, k),
        f"{_SPAN_SCHEMA}, digest binary",
    )
    return materialize(paths, "paths")


def _with_source_doc_id(spans: DataFrame) -> DataFrame:
    """Add the smallest document id with the same ``digest``, or null if only one document has it."""
    sources = (
        spans.groupBy("digest")
        .agg(
            F.min("key.doc_id").alias("source_doc_id"),
            F.max("key.doc_id").alias("latest"),
        )
        .filter("source_doc_id < latest")
    )
    return materialise_and_join(spans, sources.drop("latest"), "digest", "left")


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's disjoint spans as ``firsts`` and ``ends``, merging adjacent ones."""
    starts = collect_set("first")
    ends = collect_set("end")
    return spans.groupBy("key").agg(
        sort_array(array_except(starts, ends)).alias("firsts"),
        sort_array(array_except(ends, starts)).alias("ends"),
    )


def _digest(col_name: str) -> Column:
    return unhex(sha2(col_name, 256))


def _minimiser_runs(k: int, keys: pa.Array, texts: pa.Array) -> Columns:
    """Return one row per run of windows with the same minimiser, about one per ``k / 4`` words."""
    words = WordBatch.of(texts)
    ngram_size = (k + 1) // 2
    windows = words.ngram_starts(k)
    minimisers = rolling_min(
        ngram_hashes(words.hashes, ngram_size), k - ngram_size + 1
    )[windows]
    runs = run_bounds(minimisers, words.text_of[windows])
    run_starts = windows[runs[:-1]]
    rows = words.text_of[run_starts]
    span_starts = run_starts - words.bounds[rows]
    return {
        "minimiser": minimisers[runs[:-1]].view(np.int64),
        "key": keys.take(rows),
        "first": span_starts,
        "end": span_starts + np.diff(runs),
    }


def _filter_cross_document_runs(
    minimisers: pa.Array, keys: pa.Array, firsts: pa.Array, ends: pa.Array
) -> Columns:
    """Filter sorted runs to those whose minimiser occurs in more than one document.

    The first and last minimisers are always kept, because they may continue in other batches.
    """
    group_bounds = run_bounds(minimisers.to_numpy())
    doc_ids = keys.field("doc_id").to_numpy()
    is_shared = doc_ids[group_bounds[:-1]] != doc_ids[group_bounds[1:] - 1]
    is_shared[[0, -1]] = True
    mask = np.repeat(is_shared, np.diff(group_bounds))
    return {
        "key": keys.filter(mask),
        "first": firsts.filter(mask),
        "end": ends.filter(mask),
    }


def _extract_span_words(
    k: int, keys: pa.Array, texts: pa.Array, firsts: pa.Array, ends: pa.Array
) -> Columns:
    words = WordBatch.of(texts)
    rows, first, end = _flatten_list_columns(firsts, ends)
    lengths = end - first + k - 1
    word_indices = concat_ranges(words.bounds[rows] + first, lengths)
    span_texts = words.joined(word_indices, lengths_to_bounds(lengths))
    return {"key": keys.take(rows), "first": first, "end": end, "words": span_texts}


def _explode_walk_edges(k: int, walks: pa.Array, spelled: pa.Array) -> Columns:
    """Return each walk's edges with the previous and next word hashes, or 0 at the walk's ends."""
    words = WordBatch.of(spelled)
    windows = words.ngram_starts(k)
    rows = words.text_of[windows]
    steps = windows - words.bounds[rows]
    hashes = words.hashes.view(np.int64)
    has_next = windows + k < words.bounds[rows + 1]
    return {
        "walk": walks.take(rows),
        "step": steps,
        "edge": ngram_hashes(words.hashes, k)[windows].view(np.int64),
        "before": np.where(steps > 0, hashes[windows - 1], 0),
        "after": np.where(has_next, hashes[np.where(has_next, windows + k, 0)], 0),
    }


def _split_walks(
    k: int, keys: pa.Array, firsts: pa.Array, spelled: pa.Array, borders: pa.Array
) -> Columns:
    words = WordBatch.of(spelled)
    rows, steps = _flatten_list_columns(borders)
    start_indices = np.flatnonzero(rows[:-1] == rows[1:])
    rows = rows[start_indices]
    first = steps[start_indices]
    end = steps[start_indices + 1]
    byte_starts = words.starts[words.bounds[rows] + first].tolist()
    byte_ends = words.ends[words.bounds[rows] + end + k - 2].tolist()
    data = memoryview(words.data)
    walk_offsets = firsts.to_numpy()[rows]
    return {
        "key": keys.take(rows),
        "first": walk_offsets + first,
        "end": walk_offsets + end,
        "digest": [
            sha256(data[a:b]).digest()
            for a, b in zip(byte_starts, byte_ends, strict=True)
        ],
    }


def _remove_windows(
    k: int, texts: pa.Array, firsts: pa.Array, ends: pa.Array
) -> Columns:
    words = WordBatch.of(texts)
    rows, first, end = _flatten_list_columns(firsts, ends)
    first_word = words.bounds[rows] + first
    end_word = words.bounds[rows] + end + k - 1
    removed_words = _coverage_mask(len(words.starts), first_word, end_word)

    # In ``words.data``, each text is followed by one separator byte.
    text_ends = words.text_starts[1:] - 1
    next_starts = np.append(words.starts, len(words.data))[end_word]
    byte_ends = np.minimum(next_starts, text_ends[rows])
    removed_bytes = _coverage_mask(len(words.data), words.starts[first_word], byte_ends)
    removed_bytes[text_ends] = True
    deduplicated = strings_from_offsets(
        words.data[~removed_bytes],
        lengths_to_bounds(segment_sums(~removed_bytes, words.text_starts)),
    )
    return {
        "n_words": words.counts,
        "n_removed": segment_sums(removed_words, words.bounds),
        "text": pc.if_else(texts.is_null(), None, deduplicated),
    }


def _coverage_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    mask = np.zeros(length, bool)
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        mask[start:end] = True
    return mask


def _flatten_list_columns(*columns: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten list columns of equal shape into parent row indices, then each column's values."""
    lengths = columns[0].value_lengths().fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, *(column.flatten().to_numpy() for column in columns)
