"""Pack examples into training sequences using vector bin packing.

Each example is a vector of (tokens, one segment, loss tokens). Sequences are filled one at a time
with the dot-product heuristic (Panigrahy et al., 2011): among the examples that still fit, pick the
one with the largest weighted dot product with the remaining capacity. A sequence with few loss
tokens therefore favours examples that have many.

Examples are packed in fixed-size pools of consecutive rows. This bounds the size of every task
regardless of the data, and preserves curriculum order across pools.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    greatest,
    input_file_block_start,
    input_file_name,
    isnotnull,
    lit,
    lpad,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from fareweather.functions.numbers import total
from fareweather.llm.frames import collect_in_chunks, numbered
from fareweather.llm.tasks import Columns, apply_arrow_udf, flat_map_batches, map_groups
from fareweather.llm.vocabularies import Vocabulary
from fareweather.llm.words import (
    lengths_to_bounds,
    bounds_to_segment_ids,
    strings_from_offsets,
)

END_OF_DOCUMENT_ID = 2


@dataclass(frozen=True)
class SequenceLimits:
    """The maximum number of tokens, segments and loss tokens in one sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"limits must be positive: {self}")


def pack(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    shard: Column | None = None,
    pool_size: int = 2048,
) -> DataFrame:
    """Assign each example a ``sequence_id`` and ``offset`` from its ``length`` and ``loss_tokens``.

    Existing ``sequence_id`` and ``offset`` columns are replaced; other columns pass through.
    Sequence ids increase, with gaps, by ``shard`` and then by row order. Ties go to the earlier
    example, and duplicate rows are all packed. Null or negative counts are treated as 0. An example
    that exceeds a limit on its own gets nulls. Empty input gives an empty result.
    """
    pooled = numbered(examples.drop("sequence_id", "offset"), shard).select(
        "row",
        "number",
        expr(f"number div {pool_size}").alias("pool"),
        greatest(col("row.length").cast("long"), lit(0)).alias("length"),
        greatest(col("row.loss_tokens").cast("long"), lit(0)).alias("loss_tokens"),
    )
    schema = (
        StructType([pooled.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = map_groups(pooled, "pool", partial(_pack_pool, limits), schema)
    return packed.select("row.*", "sequence_id", "offset")


def cut_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits = SequenceLimits(),
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Encode each text, append ``end_id``, and split it only if it does not fit one sequence.

    Returns one row per chunk: ``doc_id``, ``start``, ``length``, ``loss_tokens`` (equal to
    ``length``), ``doc_tokens``, ``ids`` as little-endian unsigned 32-bit integers, and a ``shard``
    key that preserves a stored table's order. A null or empty text encodes to just ``end_id``.
    Every row is processed, regardless of its id.
    """
    return flat_map_batches(
        docs.select(
            col("doc_id").cast("long"), _write_order_key(docs).alias("shard"), "text"
        ),
        partial(
            _chunk_document_batch,
            vocabulary,
            min(limits.tokens, limits.loss_tokens),
            end_id,
        ),
        "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary, "
        "shard string",
    )


def measure_conversations(
    turns: DataFrame, vocabulary: Vocabulary, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Compute ``length`` and ``loss_tokens`` for each ``conv_id``, as input for ``pack``.

    Each turn counts its text's tokens plus one end token. Only turns with a role in ``loss_roles``
    contribute to the loss.
    """

    def count_tokens(texts: pa.Array) -> Columns:
        return {"tokens": np.diff(vocabulary.encoder().encode(texts).id_bounds) + 1}

    turn_lengths = turns.select(
        "conv_id",
        "role",
        apply_arrow_udf(count_tokens, "tokens long", "text").alias("turn"),
    )
    loss_tokens = when(col("role").isin(*loss_roles), col("turn.tokens"))
    return turn_lengths.groupBy("conv_id").agg(
        total("turn.tokens").alias("length"), total(loss_tokens).alias("loss_tokens")
    )


def chunk_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits = SequenceLimits(),
    loss_roles: Sequence[str] = ("assistant",),
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Encode conversations into chunks within ``limits``, appending ``end_id`` to each turn.

    A conversation that fits in a sequence is one chunk. Others are split after the last turn that
    fits, and mid-turn only if the turn alone is too large. Returns one row per chunk: ``conv_id``,
    the sort keys ``part`` and ``start``, ``length``, ``loss_tokens``, ``ids``, and a ``loss_mask``
    with one byte per token, set to 1 for roles in ``loss_roles``. A part has at most
    ``limits.tokens`` turns, which bounds how much of a conversation a task holds.

    Turns are ordered by ``turn`` (nulls first), then ``role`` and ``text``; duplicate rows are
    kept. Null ids form one conversation, a null role is masked from the loss, and a null or empty
    text encodes to just ``end_id``. Empty input gives an empty result.
    """
    turns = turns.select(col("conv_id").cast("long"), "turn", "role", "text")
    is_loss_role = transform(
        "members.role", lambda role: role.isin(*loss_roles).eqNullSafe(True)
    )
    parts = collect_in_chunks(turns, "conv_id", limits.tokens)
    return flat_map_batches(
        parts.select(
            "conv_id", "part", "members.text", is_loss_role.alias("bear_loss")
        ),
        partial(_chunk_conversation_batch, vocabulary, limits, end_id),
        "conv_id long, part long, start long, length long, loss_tokens long, ids binary, "
        "loss_mask binary",
    )


def assemble_sequences(
    packed: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Build the padded ``ids`` and ``loss_mask``, plus ``segment_lengths``, per ``sequence_id``.

    The mask has one byte per token and is 0 for padding. If the input has no ``loss_mask`` column,
    all of its tokens contribute to the loss.
    """
    if "loss_mask" not in packed.columns:
        packed = packed.withColumn("loss_mask", expr("rpad(X'', int(length), X'01')"))
    chunks = sort_array(collect_list(struct("offset", "length", "ids", "loss_mask")))

    def concat_and_pad(name: str, padding: bytes) -> Column:
        concatenated = aggregate(
            f"pieces.{name}", lit(b""), lambda acc, x: concat(acc, x)
        )
        n_bytes = lit(len(padding) * limits.tokens)
        return call_function("rpad", concatenated, n_bytes, lit(padding)).alias(name)

    return (
        packed.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            concat_and_pad("ids", pad_id.to_bytes(4, "little")),
            concat_and_pad("loss_mask", b"\0"),
            col("pieces.length").alias("segment_lengths"),
        )
    )


def _write_order_key(docs: DataFrame) -> Column:
    """Build a sort key that restores write order from file names, as Spark reads files by size."""
    if len({path.rpartition("/")[0] for path in docs.inputFiles()}) != 1:
        return lit("")
    # Spark zero-pads part file numbers to only five digits.
    file_name = input_file_name()
    part_number = lpad(regexp_extract(file_name, r"/part-(\d+)[^/]*$", 1), 10, "0")
    return format_string(
        "%s %s %020d", part_number, file_name, input_file_block_start()
    )


def _chunk_document_batch(
    vocabulary: Vocabulary,
    longest: int,
    end_id: int,
    doc_ids: pa.Array,
    shards: pa.Array,
    texts: pa.Array,
) -> Columns:
    encoded = vocabulary.encoder().encode(texts)
    ids = np.insert(encoded.ids, encoded.id_bounds[1:], end_id).astype("<u4")
    doc_tokens = np.diff(encoded.id_bounds) + 1
    chunk_bounds = lengths_to_bounds(-(-doc_tokens // longest))
    rows = bounds_to_segment_ids(chunk_bounds)
    starts = (np.arange(len(rows)) - chunk_bounds[rows]) * longest
    lengths = np.minimum(doc_tokens[rows] - starts, longest)
    return {
        "doc_id": doc_ids.take(rows),
        "start": starts,
        "length": lengths,
        "loss_tokens": lengths,
        "doc_tokens": doc_tokens[rows],
        "ids": strings_from_offsets(
            ids.view(np.uint8), 4 * lengths_to_bounds(lengths)
        ).view(pa.binary()),
        "shard": shards.take(rows),
    }


def _chunk_conversation_batch(
    vocabulary: Vocabulary,
    limits: SequenceLimits,
    end_id: int,
    conv_ids: pa.Array,
    parts: pa.Array,
    texts: pa.Array,
    bear_loss: pa.Array,
) -> Columns:
    encoded = vocabulary.encoder().encode(texts.flatten())
    ids = np.insert(encoded.ids, encoded.id_bounds[1:], end_id).astype("<u4")
    turn_bounds = lengths_to_bounds(np.diff(encoded.id_bounds) + 1)
    part_bounds = turn_bounds[lengths_to_bounds(texts.value_lengths().to_numpy())]
    loss_mask = np.repeat(bear_loss.flatten().to_numpy(False), np.diff(turn_bounds))
    loss_cumsum = lengths_to_bounds(loss_mask)
    chunk_bounds = np.array(
        [0, *_find_chunk_ends(limits, part_bounds, turn_bounds, loss_cumsum)]
    )
    rows = np.searchsorted(part_bounds, chunk_bounds[:-1], "right") - 1
    return {
        "conv_id": conv_ids.take(rows),
        "part": parts.take(rows),
        "start": chunk_bounds[:-1] - part_bounds[rows],
        "length": np.diff(chunk_bounds),
        "loss_tokens": np.diff(loss_cumsum[chunk_bounds]),
        "ids": strings_from_offsets(ids.view(np.uint8), 4 * chunk_bounds).view(
            pa.binary()
        ),
        "loss_mask": strings_from_offsets(loss_mask.view(np.uint8), chunk_bounds).view(
            pa.binary()
        ),
    }


def _find_chunk_ends(
    limits: SequenceLimits,
    part_bounds: np.ndarray,
    turn_bounds: np.ndarray,
    loss_cumsum: np.ndarray,
) -> Iterator[int]:
    for start, end in pairwise(part_bounds):
        while start < end:
            loss_end = loss_cumsum.searchsorted(
                loss_cumsum[start] + limits.loss_tokens, "right"
            )
            max_end = min(end, start + limits.tokens, loss_end - 1)
            turn_end = turn_bounds[turn_bounds.searchsorted(max_end, "right") - 1]
            start = turn_end if turn_end > start else max_end
            yield start


def _pack_pool(limits: SequenceLimits, pool: pa.Table) -> pa.Table:
    pool = pool.sort_by("number")
    lengths = pool["length"].to_numpy()
    capacity = np.array(astuple(limits))
    demands = np.stack([lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()])
    pending = (demands <= capacity[:, None]).all(axis=0)
    oversized = ~pending
    # Normalise demand and remaining space by capacity, and weight each limit by its total load.
    weights = demands[:, pending].sum(axis=1) / capacity.astype(float) ** 3

    # A pool has no more sequences than examples, so its row numbers can serve as unique ids.
    sequence_id = pool["number"][0].as_py()
    sequence_ids = np.zeros_like(lengths)
    offsets = np.zeros_like(lengths)
    while pending.any():
        remaining = capacity.copy()
        candidates = np.flatnonzero(pending)
        while len(candidates):
            candidate_demands = demands.take(candidates, axis=1)
            best = candidates[np.argmax((weights * remaining) @ candidate_demands)]
            sequence_ids[best], offsets[best] = (
                sequence_id,
                limits.tokens - remaining[0],
            )
            remaining -= demands[:, best]
            pending[best] = False
            candidates = candidates[
                (candidate_demands <= remaining[:, None]).all(axis=0)
                & (candidates != best)
            ]
        sequence_id += 1
    packed = {
        "row": pool["row"],
        "sequence_id": pa.array(sequence_ids, mask=oversized),
        "offset": pa.array(offsets, mask=oversized),
    }
    return pa.table(packed).take(np.lexsort((offsets, sequence_ids)))
