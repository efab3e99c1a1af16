"""Near-duplicate detection with MinHash and an LSH forest (Bawa, Condie and Ganesan, 2005).

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Each tree sorts the nodes by its own ordering of the MinHash signature. Nodes that agree on the
   first ``depth`` values form an LSH bucket (the ``region`` column).
3. A node's candidates are its longest-common-prefix neighbours. In a small bucket that is every
   other node. The larger the bucket, the longer the prefix that a candidate must share.
4. Candidate pairs are verified on their full shingle sets and grouped into connected components.
5. If a large bucket still has several components, an exact upper bound on the overlap prunes the
   nodes with too few shared shingles. Those remaining outside the largest component are compared
   with the bucket by blocked matrix multiplication, which emits component merges instead of pairs.

No match between nodes that share a bucket is therefore missed. With the defaults, a pair exactly at
the threshold shares no bucket with probability below 1 in 10,000, and more similar pairs far less.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fareweather.functions.numbers import total
from fareweather.llm.components import connected_components, stars
from fareweather.llm.frames import document_key, materialise_and_join, row_struct
from fareweather.llm.tasks import (
    Columns,
    apply_arrow_udf,
    flat_map_batches,
    to_list_array,
    map_groups,
)
from fareweather.llm.words import (
    WordBatch,
    lengths_to_bounds,
    combine_hashes,
    ngram_hashes,
    bounds_to_segment_ids,
    run_bounds,
)
from fareweather.session import materialize, passing_tables

# Number of tree levels below the bucket prefix. Each level is encoded as one hex digit.
_TAIL_LEVELS = 16
_SORTED_TOGETHER = 1000
_SHINGLE_BATCH_SIZE = 256
_BLOCK_NODES, _BLOCK_SHINGLES = 1024, 1 << 18
_COLUMN_BATCH_SIZE = 1024

_Numbers = TypeVar("_Numbers", Column, np.ndarray)


@dataclass(frozen=True)
class LSHForestConfig:
    """Settings for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent`` percent. ``neighbours`` is the maximum number of predecessors per tree that
    the first pass compares. It shifts work between the passes without affecting the result.
    """

    shingle_words: int = 5
    percent: int = 80
    trees: int = 32
    miss_chance: float = 1e-4
    neighbours: int = 3

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent < 100
            or min(self.shingle_words, self.trees, self.neighbours) < 1
        ):
            raise ValueError(
                f"percent must lie between 0 and 100, and counts be positive: {self}"
            )
        if self.depth < 1:
            raise ValueError(
                f"this threshold needs more trees to keep its miss chance: {self}"
            )

    @property
    def depth(self) -> int:
        """The longest prefix whose false-negative rate at the threshold is within ``miss_chance``."""
        collision_prob = 1 - self.miss_chance ** (1 / self.trees)
        return math.floor(math.log(collision_prob) / math.log(self.percent / 100))

    def is_enough(
        self, overlap: _Numbers, size: _Numbers, other_size: _Numbers
    ) -> _Numbers:
        """Return whether two sets sharing ``overlap`` shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def duplicate_groups(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Only
    ASCII letters are lower-cased. A text with too few words becomes a single shingle; a text that
    is null or has no words matches nothing. Rows that share an id are each evaluated on their own
    text, so duplicate rows get the same result. A null id never identifies a component, and is kept
    only if every id in its group is null. Empty input gives an empty result.
    """
    return _materialise_duplicate_groups(docs, forest).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return the rows that ``duplicate_groups`` keeps, deduplicated by id and text."""
    duplicate_keys = (
        _materialise_duplicate_groups(docs, forest)
        .groupBy("key")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    duplicate_keys = materialize(duplicate_keys, "duplicates")
    keyed = docs.select(row_struct(), document_key().alias("key"))
    flagged = materialise_and_join(keyed, duplicate_keys, "key", "left")
    deduplicated = flagged.filter(isnull("kept"))
    if not duplicate_keys.filter("kept").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("kept").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _materialise_duplicate_groups(
    docs: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    with passing_tables() as materialise_result:
        return materialise_result(_assign_group_ids(docs, forest), "duplicate-groups")


def _assign_group_ids(docs: DataFrame, forest: LSHForestConfig) -> DataFrame:
    texts = docs.select(document_key().alias("key"), "text")
    signature = apply_arrow_udf(
        partial(_compute_signatures, forest),
        "n_shingles long, digest binary, regions array<long>, tails array<long>",
        "text",
    )
    signatures = texts.select("key", signature.alias("signature")).select(
        "key", "signature.*"
    )
    signatures = materialize(signatures, "signatures")
    nodes = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest", col("n_shingles").alias("size"))
        .agg(
            count("*").alias("copies"),
            F.min("key.doc_id").alias("first_id"),
            *(any_value(name).alias(name) for name in ("key", "regions", "tails")),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    nodes = materialize(nodes, "shingle-sets")

    # Most documents have no exact or near duplicate, and form their own group without a lookup.
    components = _find_components(nodes, texts, forest)
    components = components.union(
        components.select("component", "component").distinct()
    )
    members = (
        materialise_and_join(
            nodes.select("node", "digest", "copies", "first_id"),
            components,
            "node",
            "left",
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "node"))
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_by_digest = materialise_and_join(
        members, component_ids, "component"
    ).select("digest", "component_id")
    component_id = coalesce("component_id", "key.doc_id")
    return materialise_and_join(
        signatures, component_by_digest, "digest", "left"
    ).select(
        "key",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("key.doc_id")).alias("kept"),
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to a node with a smaller id."""
    entries = nodes.select("node", "size", inline(arrays_zip("regions", "tails")))
    entries = entries.toDF("node", "size", "region", "tail")
    bucket_sizes = (
        nodes.select(explode("regions").alias("region"))
        .groupBy("region")
        .agg(count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    entries = materialize(
        materialise_and_join(entries, bucket_sizes, "region"), "forest"
    )
    # From here on, shuffle only the texts of nodes that share a bucket.
    candidate_nodes = materialise_and_join(
        nodes.select("node", "key"), entries.select("node").distinct(), "node"
    )
    texts = (
        materialise_and_join(texts, candidate_nodes, "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    texts = materialize(texts, "candidate-texts")

    components = connected_components(
        _verify_candidate_pairs(
            _generate_candidate_pairs(entries, forest), texts, forest
        )
    )
    large_bucket_entries = entries.filter(col("crowd") > forest.neighbours + 1)
    unresolved = _find_unresolved_nodes(
        _with_component(large_bucket_entries, components), texts, forest
    )
    return connected_components(
        components.union(_find_cross_component_links(unresolved, forest))
    )


def _generate_candidate_pairs(entries: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Pair each node with its predecessor, and with all predecessors that share a rare prefix.

    The required prefix is the shortest that at most ``forest.neighbours`` predecessors share. Very
    large buckets are salted and sorted in separate partitions, with a different salt in each tree.
    """
    salt = pmod(xxhash64("region", "node"), ceil(col("crowd") / _SORTED_TOGETHER))
    window = Window.partitionBy("region", salt).orderBy("tail", "node")

    def common_prefix_length(offset: int) -> Column:
        differing_bits = col("tail").bitwiseXOR(lag("tail", offset).over(window))
        return _TAIL_LEVELS - length(ltrim(F.hex(differing_bits), lit("0")))

    depth = coalesce(common_prefix_length(forest.neighbours + 1) + 1, lit(0))
    extra_candidates = (
        when(common_prefix_length(offset) >= depth, lag("node", offset).over(window))
        for offset in range(2, forest.neighbours + 1)
    )
    return (
        entries.select(
            "node", array(lag("node").over(window), *extra_candidates).alias("others")
        )
        .select("node", explode("others").alias("other"))
        .filter(isnotnull("other"))
    )


def _find_unresolved_nodes(
    members: DataFrame, texts: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return the nodes that could still match another component in one of their buckets.

    Buckets are grouped by their largest component (``hub``) to avoid repeating work across trees.
    A node's ``reach`` is the number of its shingles that also occur in another component, which is
    an upper bound on its overlap with any node outside its own component.
    """
    multi_component_buckets = (
        members.groupBy("region", "component")
        .agg(count("*").alias("members"), F.min("size").alias("size"))
        .groupBy("region")
        .agg(
            count("*").alias("components"),
            F.min("size").alias("least_size"),
            F.max(struct("members", "component"))["component"].alias("hub"),
        )
        .filter("components > 1")
    )
    candidates = (
        materialise_and_join(members, multi_component_buckets, "region")
        .groupBy("node", "component", "size")
        .agg(F.min("least_size").alias("least_size"), collect_set("hub").alias("hubs"))
    )
    candidates = materialise_and_join(texts, candidates, "node")
    shingles = flat_map_batches(
        candidates.select("node", "component", "text"),
        partial(_explode_shingles, forest),
        "node long, component long, shingle long",
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("widespread"))
        .filter("widespread")
    )
    shared_counts = (
        materialise_and_join(shingles, shared_shingles, "shingle")
        .groupBy("node")
        .count()
    )
    max_overlap = col("reach")
    return (
        materialise_and_join(candidates, shared_counts.toDF("node", "reach"), "node")
        .filter(
            forest.is_enough(
                max_overlap, col("size"), greatest(max_overlap, "least_size")
            )
        )
        .select(explode("hubs").alias("hub"), "node", "component", "size", "text")
    )


def _find_cross_component_links(
    unresolved: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Find links between components by comparing tiles, which are pairs of bounded-size blocks.

    Nodes outside the ``hub`` component fill the first blocks, and nodes inside it the rest. Every
    tile includes a block of outside nodes, so the cost is O(outside nodes * all nodes).
    """
    is_outside_hub = col("component") != col("hub")
    block_fraction = (
        greatest("size", lit(_BLOCK_SHINGLES // _BLOCK_NODES)) / _BLOCK_SHINGLES
    )
    block_counts = unresolved.groupBy("hub").agg(
        ceil(total(when(is_outside_hub, block_fraction))).alias("outer"),
        ceil(total(when(~is_outside_hub, block_fraction))).alias("inner"),
    )
    n_outer = col("outer")
    n_inner = col("inner")
    own_block = col("block")
    block = when(is_outside_hub, pmod(xxhash64("node"), n_outer)).otherwise(
        n_outer + pmod(xxhash64("node"), n_inner)
    )
    partner_blocks = sequence(
        lit(0), when(is_outside_hub, n_outer + n_inner).otherwise(n_outer) - 1
    )
    tiles = (
        materialise_and_join(unresolved, block_counts.filter(n_outer > 0), "hub")
        .withColumns({"block": block, "partner": explode(partner_blocks)})
        .withColumn(
            "tile",
            array("hub", least(own_block, "partner"), greatest(own_block, "partner")),
        )
        .select("tile", "block", "partner", "component", "text")
    )
    schema = StructType.fromDDL("node long, component long")
    return map_groups(tiles, "tile", partial(_merge_tile, forest), schema)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = materialise_and_join(rows, components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose exact Jaccard similarity meets the threshold."""
    pairs = pairs.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    pairs = materialize(pairs.distinct(), "candidates")
    overlap = apply_arrow_udf(
        partial(_compute_overlaps, forest),
        "common long, size long, other_size long",
        "text",
        "other_text",
    )
    return (
        pairs.join(texts, "node")
        .join(texts.toDF("other", "other_text"), "other")
        .select("node", "other", overlap.alias("sets"))
        .filter(
            forest.is_enough(*map(col, ("sets.common", "sets.size", "sets.other_size")))
        )
        .select("node", "other")
    )


def _compute_shingle_sets(forest: LSHForestConfig, texts: pa.Array) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    words = WordBatch.of(pc.ascii_lower(texts))
    shingles = ngram_hashes(words.hashes, forest.shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < forest.shingle_words:
            shingle_sets.append(ngram_hashes(words.hashes[start:end], end - start))
        else:
            sorted_hashes = np.sort(shingles[start : end - forest.shingle_words + 1])
            shingle_sets.append(sorted_hashes[run_bounds(sorted_hashes)[:-1]])
    return shingle_sets


def _compute_signatures(forest: LSHForestConfig, texts: pa.Array) -> Columns:
    shingle_sets = _compute_shingle_sets(forest, texts)
    n_hashes = forest.trees * forest.depth
    seeds = np.arange(1, n_hashes + 1, dtype=np.uint64)
    # Multiplying by an odd number permutes the 32-bit integers.
    permutations = combine_hashes(seeds, seeds).astype(np.uint32) | 1
    signatures = np.full(
        (len(shingle_sets), n_hashes), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(signatures, shingle_sets, strict=True):
        values = shingles.astype(np.uint32)[:, None]
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            np.minimum(
                signature,
                (values[start : start + _SHINGLE_BATCH_SIZE] * permutations).min(0),
                signature,
            )

    # Tree t reads the signature starting at index t * depth, wrapping around at the end.
    def hash_level(level: int) -> np.ndarray:
        indices = (np.arange(forest.trees) * forest.depth + level) % n_hashes
        return combine_hashes(signatures[:, indices].astype(np.uint64), seeds[indices])

    buckets = hash_level(0)
    tails = np.zeros((len(shingle_sets), forest.trees), np.uint64)
    for level in range(1, forest.depth):
        buckets = combine_hashes(buckets, hash_level(level))
    for level in range(forest.depth, forest.depth + _TAIL_LEVELS):
        tails = tails << np.uint64(4) | hash_level(level) >> np.uint64(60)
    list_offsets = np.arange(len(shingle_sets) + 1) * forest.trees
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "regions": to_list_array(buckets.ravel().view(np.int64), list_offsets),
        "tails": to_list_array(tails.ravel().view(np.int64), list_offsets),
    }


def _explode_shingles(
    forest: LSHForestConfig, nodes: pa.Array, components: pa.Array, texts: pa.Array
) -> Columns:
    shingle_sets = _compute_shingle_sets(forest, texts)
    sizes = [len(shingles) for shingles in shingle_sets]
    return {
        "node": np.repeat(nodes.to_numpy(), sizes),
        "component": np.repeat(components.to_numpy(), sizes),
        "shingle": np.concatenate(shingle_sets).view(np.int64),
    }


def _compute_overlaps(
    forest: LSHForestConfig, texts: pa.Array, other_texts: pa.Array
) -> Columns:
    encoded = pa.concat_arrays([texts, other_texts]).dictionary_encode()
    distinct_sets = _compute_shingle_sets(forest, encoded.dictionary)
    shingle_sets = [distinct_sets[index] for index in encoded.indices.to_numpy()]
    left = shingle_sets[: len(texts)]
    right = shingle_sets[len(texts) :]
    return {
        "common": [
            len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(left, right)
        ],
        "size": [len(shingles) for shingles in left],
        "other_size": [len(shingles) for shingles in right],
    }


def _merge_tile(forest: LSHForestConfig, tile: pa.Table) -> pa.Table:
    shingle_sets = _compute_shingle_sets(forest, tile["text"].combine_chunks())
    block, partner, component = (
        tile[name].to_numpy() for name in ("block", "partner", "component")
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    left = np.flatnonzero(block <= partner)
    right = np.flatnonzero(block >= partner)

    # Build an incidence matrix with one column per shared shingle, in batches to bound memory.
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_bounds(shingles[order]))
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    columns = bounds_to_segment_ids(lengths_to_bounds(doc_freqs[doc_freqs > 1]))
    overlaps = np.zeros((len(left), len(right)))
    for start, end in pairwise(run_bounds(columns // _COLUMN_BATCH_SIZE)):
        incidence = np.zeros((len(shingle_sets), _COLUMN_BATCH_SIZE), np.float32)
        incidence[rows[start:end], columns[start:end] % _COLUMN_BATCH_SIZE] = 1
        overlaps += incidence[left] @ incidence[right].T

    left_matches, right_matches = np.nonzero(
        forest.is_enough(overlaps, sizes[left, None], sizes[right])
    )
    return pa.table(
        stars(component[left[left_matches]], component[right[right_matches]])
    )
