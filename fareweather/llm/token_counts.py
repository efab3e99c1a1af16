"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document stores a segment tree over its pre-tokens. A leaf covers a short run of pre-tokens,
and every node holds the character and token totals of its subtree, so the root holds the
document's token count. An edit finds the affected leaves by character offset, including one
character of context on each side, because that determines whether a split between pre-tokens is
still safe. Only those leaves are re-encoded, and only their ancestors are updated.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from fareweather.llm.frames import collect_in_chunks, materialise_and_join
from fareweather.llm.tasks import Columns, apply_arrow_udf, flat_map_batches
from fareweather.llm.vocabularies import SAFE_SPLIT_PATTERN, Encoder, Vocabulary
from fareweather.llm.words import sanitise_texts
from fareweather.session import materialize

_PRETOKENS_PER_LEAF = 32
_TREE_SCHEMA = "n_tokens long, char_sums array<int>, token_sums array<int>"


def build_token_trees(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document and build its segment tree.

    Returns ``doc_id``, ``text``, ``n_tokens`` and the tree columns ``char_sums`` and ``token_sums``.
    Persist this table between edits. A null or empty text has no tokens. Rows are counted
    independently, regardless of id. Empty input produces empty output.
    """
    tree = apply_arrow_udf(partial(_build_tree_batch, vocabulary), _TREE_SCHEMA, "text")
    return docs.select("doc_id", "text", tree.alias("tree")).select(
        "doc_id", "text", "tree.*"
    )


def apply_edits(
    trees_df: DataFrame, edits: Column | str, vocabulary: Vocabulary
) -> DataFrame:
    """Apply each row's ``edits`` to the output of ``build_token_trees``.

    ``edits`` is an array of structs, each replacing ``removed`` code points at offset ``start`` with
    the text ``inserted``. Edits apply in order, so offsets refer to the result of earlier edits.
    Ranges are clipped to the text, null fields default to 0 or empty, and a null edit or array is a
    no-op. A null text becomes empty. The result can be persisted and edited again, and also has
    ``n_tokens_before`` and ``n_chars_encoded`` (the number of characters re-encoded).
    """
    return _apply_edit_pass(_init_edit_state(trees_df, edits), vocabulary)


def replay_log(
    trees_df: DataFrame,
    log_df: DataFrame,
    vocabulary: Vocabulary,
    edits_per_pass: int = 100_000,
) -> DataFrame:
    """Like ``apply_edits``, but read the edits from a log with one row per edit.

    ``log_df`` has ``doc_id``, ``number``, ``start``, ``removed`` and ``inserted``. Each document's
    edits are deduplicated and applied in ``number`` order, with ties broken by the other columns.
    Edits with a null or unknown id are ignored. No row holds more than ``edits_per_pass`` edits:
    documents with longer logs are processed separately in extra passes, with identical results.
    """
    log_df = log_df.select("doc_id", "number", "start", "removed", "inserted").dropna(
        subset="doc_id"
    )
    chunks_df = materialize(
        collect_in_chunks(log_df.distinct(), "doc_id", edits_per_pass), "edits"
    )

    def replay_chunk(state_df: DataFrame, chunk_index: int) -> DataFrame:
        edits_df = chunks_df.filter(col("part") == chunk_index).drop("part")
        return _apply_edit_pass(
            materialise_and_join(state_df, edits_df, "doc_id", "left"), vocabulary
        )

    edited_df = replay_chunk(_init_edit_state(trees_df), 0)
    if not (last_chunk_index := chunks_df.agg(F.max("part")).first()[0]):
        return edited_df
    edited_df = materialize(edited_df, "trees")
    multi_pass_ids = chunks_df.filter("part = 1").select("doc_id")
    multi_pass_df = materialise_and_join(edited_df, multi_pass_ids, "doc_id")
    for chunk_index in range(1, last_chunk_index + 1):
        multi_pass_df = materialize(replay_chunk(multi_pass_df, chunk_index), "trees")
    return materialise_and_join(edited_df, multi_pass_ids, "doc_id", "left_anti").union(
        multi_pass_df
    )


def _init_edit_state(trees_df: DataFrame, *edits: Column | str) -> DataFrame:
    """Project stored trees to the output schema of ``_apply_edit_pass``, so passes can be chained."""
    token_count = get("token_sums", 1).cast("long")
    return trees_df.select(
        col("doc_id").cast("long"),
        "text",
        token_count.alias("n_tokens"),
        "char_sums",
        "token_sums",
        token_count.alias("n_tokens_before"),
        lit(0).cast("long").alias("n_chars_encoded"),
        *edits,
    )


def _apply_edit_pass(trees_with_edits: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    schema = f"doc_id long, text string, {_TREE_SCHEMA}, n_tokens_before long, n_chars_encoded long"
    return flat_map_batches(
        trees_with_edits.drop("n_tokens"), partial(_edit_batch, vocabulary), schema
    )


class SegmentTree:
    """Segment tree of character and token sums. Node 1 is the root; n has children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaf_chars: list[int], leaf_tokens: list[int]) -> SegmentTree:
        return cls(_build_node_sums(leaf_chars), _build_node_sums(leaf_tokens))

    def leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the leaf containing character ``offset`` (clamped to the text) and its start offset."""
        offset = max(0, min(offset, self.chars[1] - 1))
        node, node_start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= node_start + self.chars[node]:
                node_start += self.chars[node]
                node += 1
        return node, node_start

    def replace(
        self, first_leaf: int, last_leaf: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace ``first_leaf`` through ``last_leaf`` with new leaves, growing the tree if needed."""
        free_slots = last_leaf + 1 - first_leaf - len(chars)
        if free_slots < 0:
            left_leaves = [
                leaf
                for leaf in range(len(self.chars) // 2, first_leaf)
                if self.chars[leaf]
            ]
            right_leaves = [
                leaf
                for leaf in range(last_leaf + 1, len(self.chars))
                if self.chars[leaf]
            ]
            for sums, leaves in (self.chars, chars), (self.tokens, tokens):
                sums[:] = _build_node_sums(
                    [sums[n] for n in left_leaves]
                    + leaves
                    + [sums[n] for n in right_leaves]
                )
            return
        for sums, leaves in (self.chars, chars), (self.tokens, tokens):
            sums[first_leaf : last_leaf + 1] = leaves + [0] * free_slots
            low, high = first_leaf // 2, last_leaf // 2
            while low:
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]
                low, high = low // 2, high // 2


def _build_node_sums(leaves: list[int]) -> list[int]:
    capacity = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * capacity + leaves + [0] * (capacity - len(leaves))
    for node in range(capacity - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _build_tree_batch(vocabulary: Vocabulary, texts: pa.Array) -> Columns:
    encoded = vocabulary.encoder().encode(texts)
    pretoken_sizes = np.stack(
        [pc.utf8_length(encoded.pretokens), encoded.ids_by_pretoken.value_lengths()]
    )
    leaf_sizes_by_doc = (
        np.add.reduceat(
            pretoken_sizes[:, start:end],
            np.arange(0, end - start, _PRETOKENS_PER_LEAF),
            axis=1,
        )
        for start, end in pairwise(encoded.bounds.tolist())
    )
    return _tree_columns(
        [SegmentTree.over(*leaf_sizes.tolist()) for leaf_sizes in leaf_sizes_by_doc]
    )


def _edit_batch(
    vocabulary: Vocabulary,
    doc_ids: pa.Array,
    texts: pa.Array,
    char_sums: pa.Array,
    token_sums: pa.Array,
    tokens_before: pa.Array,
    earlier_work: pa.Array,
    edits: pa.Array,
) -> Columns:
    stored_sums = zip(
        char_sums.to_numpy(False), token_sums.to_numpy(False), strict=True
    )
    trees = [
        SegmentTree(chars.tolist(), tokens.tolist()) for chars, tokens in stored_sums
    ]
    edit_fn = partial(_edit_document, vocabulary.encoder())
    edited_texts, n_chars_encoded = zip(
        *map(edit_fn, trees, sanitise_texts(texts).to_pylist(), edits.to_pylist())
    )
    return {
        "doc_id": doc_ids,
        "text": list(edited_texts),
        **_tree_columns(trees),
        "n_tokens_before": tokens_before,
        "n_chars_encoded": earlier_work.to_numpy() + n_chars_encoded,
    }


def _edit_document(
    encoder: Encoder, tree: SegmentTree, text: str, edits: Iterable[dict | None] | None
) -> tuple[str, int]:
    """Update ``tree`` in place; return the edited text and the number of characters re-encoded."""
    n_chars_encoded = 0
    for edit in filter(None, edits or ()):
        start = min(max(edit["start"] or 0, 0), len(text))
        end = min(start + max(edit["removed"] or 0, 0), len(text))
        # Tree offsets include the tokenizer's prefix (``encoder.lead``), if any.
        prefix_length = tree.chars[1] - len(text)
        first_leaf, region_start = tree.leaf_at(prefix_length + start - 1)
        last_leaf, last_leaf_start = tree.leaf_at(prefix_length + end)
        suffix_length = tree.chars[1] - last_leaf_start - tree.chars[last_leaf]

        text = text[:start] + (edit["inserted"] or "") + text[end:]
        prefixed_text = text and encoder.lead + text
        region = prefixed_text[region_start : len(prefixed_text) - suffix_length]
        leaves = _split_into_leaves(region, last_leaf + 1 - first_leaf)
        token_offsets = encoder.encode_parts(leaves).offsets.to_numpy()
        tree.replace(
            first_leaf,
            last_leaf,
            list(map(len, leaves)),
            np.diff(token_offsets).tolist(),
        )
        n_chars_encoded += len(region)
    return text, n_chars_encoded


def _split_into_leaves(region: str, n_slots: int) -> list[str]:
    """Split a region across its existing leaves, adding more if they would exceed twice the target size."""
    pretokens = SAFE_SPLIT_PATTERN.split(region)
    leaf_size = -(-len(pretokens) // n_slots)
    if leaf_size > 2 * _PRETOKENS_PER_LEAF:
        leaf_size = _PRETOKENS_PER_LEAF
    return list(map("".join, batched(pretokens, leaf_size)))


def _tree_columns(trees: Sequence[SegmentTree]) -> Columns:
    return {
        "n_tokens": [tree.tokens[1] for tree in trees],
        "char_sums": [tree.chars for tree in trees],
        "token_sums": [tree.tokens for tree in trees],
    }
