"""Test that packed sequences respect all limits and preserve every document's token IDs."""

import zlib
from collections import defaultdict
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr, lit

from fareweather.llm import queries
from fareweather.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    chunk_conversations,
    cut_documents,
    measure_conversations,
    pack,
)
from fareweather.llm.vocabularies import Vocabulary
from fareweather.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    generate_text,
)

TOKENIZER_NAME = queries.TRAINING_VOCABULARY


def validate_and_group_sequences(rows, limits):
    """Group rows by sequence, asserting contiguous offsets and the token and segment limits."""
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(chunks) for _, chunks in groupby(sorted_rows, lambda row: row.sequence_id)
    ]
    for chunks in sequences:
        *offsets, length = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets
        assert length <= limits.tokens and len(chunks) <= limits.segments
    return sequences


def test_packs_entire_corpus_with_little_padding(spark, corpus, plain_tokenizer):
    texts = dict(
        queries.read_documents(spark, corpus).select("doc_id", "text").collect()
    )
    ids_by_doc = {
        doc_id: np.array([*plain_tokenizer(TOKENIZER_NAME)(text), 2], "<u4")
        for doc_id, text in texts.items()
    }
    chunks = queries.packed_pieces(spark, corpus).collect()
    packed_counts = dict.fromkeys(ids_by_doc, 0)
    for chunk in sorted(chunks):
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(ids_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert sum(packed_counts.values()) > 0.99 * 4096 * len(
        validate_and_group_sequences(chunks, SequenceLimits())
    )


def test_documents_round_trip_through_assembled_sequences(spark, plain_tokenizer):
    limits = SequenceLimits(64, 4, 64)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(60))]
    packed_df = pack(
        cut_documents(
            make_documents(spark, texts), Vocabulary.load(spark, TOKENIZER_NAME), limits
        ),
        limits,
    )
    assembled_rows = assemble_sequences(packed_df, limits, pad_id=7).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assembled_rows
    }
    for row in assembled_rows:
        unpadded_length = sum(row.segment_lengths)
        assert sequences[row.sequence_id][unpadded_length:] == [7] * (
            64 - unpadded_length
        )
        assert list(row.loss_mask) == [1] * unpadded_length + [0] * (
            64 - unpadded_length
        )
    restored = [[] for _ in texts]
    for chunk in sorted(packed_df.collect()):
        restored[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    assert restored == [
        [*plain_tokenizer(TOKENIZER_NAME)(text or ""), 2] for text in texts
    ]


def test_complementary_examples_share_a_sequence(spark):
    # Packing by length alone would pair up the first ten and leave the rest one per sequence.
    examples_df = spark.createDataFrame(
        [(50, 5)] * 10 + [(50, 45)] * 10, "length int, loss_tokens int"
    )
    limits = SequenceLimits(100, 8, 50)
    assert (
        len(validate_and_group_sequences(pack(examples_df, limits).collect(), limits))
        == 10
    )


def test_packed_conversations_respect_token_segment_and_loss_limits(spark, corpus):
    limits = SequenceLimits(4096, 5, 2048)
    turns_df = spark.read.parquet(f"{corpus}/conversations.parquet")
    packed_rows = pack(
        measure_conversations(turns_df, Vocabulary.load(spark, TOKENIZER_NAME)), limits
    ).collect()
    assert len(packed_rows) == turns_df.select("conv_id").distinct().count()
    rows_within_limits = [
        row for row in packed_rows if row.length <= 4096 and row.loss_tokens <= 2048
    ]
    assert [
        row for row in packed_rows if row.sequence_id is not None
    ] == rows_within_limits
    for chunks in validate_and_group_sequences(rows_within_limits, limits):
        assert 0 < sum(chunk.loss_tokens for chunk in chunks) <= limits.loss_tokens


def test_conversations_and_loss_masks_round_trip_through_sequences(
    spark, either_join, plain_tokenizer
):
    # These chat turns are synthetic test data.
    rows = [
        (None, 0, "assistant", "nobody's"),
        *[
            (1, None, None, None),
            (1, 0, "user", "hello"),
            *[(1, 1, "assistant", "")] * 2,
        ],
        *[
            (2, 0, "user", generate_text(1, 90)),
            (2, 1, "assistant", generate_text(2, 90)),
        ],
        *((3, n, ("user", "assistant")[n % 2], "yes " * (n % 5)) for n in range(300)),
    ]
    turns_df = spark.createDataFrame(
        rows[::-1], "conv_id long, turn int, role string, text string"
    )
    turns_df = turns_df.withColumns(
        dict.fromkeys(["part", "members", "row"], lit("mine"))
    )
    limits = SequenceLimits(64, 4, 24)
    vocabulary = Vocabulary.load(spark, TOKENIZER_NAME)
    packed_df = materialize(
        pack(chunk_conversations(turns_df, vocabulary, limits), limits), "placed"
    )

    sequences = {}
    for row in assemble_sequences(packed_df, limits).collect():
        assert (
            sum(row.loss_mask) == sum(row.loss_mask[: sum(row.segment_lengths)]) <= 24
        )
        sequences[row.sequence_id] = [
            *zip(np.frombuffer(row.ids, "<u4"), row.loss_mask)
        ]
    chunks = packed_df.orderBy("part", "start").collect()
    validate_and_group_sequences(chunks, limits)
    expected = defaultdict(list)
    restored = defaultdict(list)
    for conv_id, _, role, text in rows:
        ids = [*plain_tokenizer(TOKENIZER_NAME)(text or ""), 2]
        expected[conv_id] += [(token, role == "assistant") for token in ids]
    for chunk in chunks:
        restored[chunk.conv_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
        assert chunk.conv_id == 2 or restored[chunk.conv_id][-1][0] == 2
    assert restored == expected
    assert sum(chunk.conv_id == 1 for chunk in chunks) == 1
    assert {chunk.part for chunk in chunks if chunk.conv_id == 3} == set(range(5))
    assert chunk_conversations(turns_df.limit(0), vocabulary).collect() == []


def test_pools_follow_shard_order_regardless_of_partitioning(spark):
    examples_df = spark.range(40, numPartitions=20).selectExpr(
        "*", "1 AS length", "1 AS loss_tokens"
    )
    packed_rows = pack(examples_df, shard=expr("-(id div 10)"), pool_size=10).collect()
    id_buckets = [
        {row.id // 10 for row in chunks}
        for chunks in validate_and_group_sequences(packed_rows, SequenceLimits())
    ]
    assert id_buckets == [{3}, {2}, {1}, {0}]


def test_preserves_sort_order_of_materialized_and_joined_input(spark):
    docs = make_documents(spark, [generate_text(n, n) for n in range(60)])
    materialized_df = materialize(
        docs.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id"), "x"
    )
    joined_df = materialized_df.join(
        materialize(docs.select("doc_id"), "x"), "doc_id"
    ).orderBy("doc_id")
    for sorted_df in materialized_df, joined_df:
        chunks_df = cut_documents(sorted_df, Vocabulary.load(spark, TOKENIZER_NAME))
        packed_df = pack(chunks_df, shard=col("shard"), pool_size=5)
        pool_ids = [
            chunk.doc_id // 5 for chunk in packed_df.orderBy("sequence_id").collect()
        ]
        assert pool_ids == sorted(pool_ids)


def test_packs_all_edge_case_rows(spark):
    chunks = pack(
        cut_documents(
            make_edge_case_documents(spark), Vocabulary.load(spark, TOKENIZER_NAME)
        )
    ).collect()
    validate_and_group_sequences(chunks, SequenceLimits())
    doc_lengths = [chunk.doc_tokens for chunk in chunks if chunk.start == 0]
    assert len(doc_lengths) == 7 and sum(doc_lengths) == sum(
        chunk.length for chunk in chunks
    )


def test_null_counts_are_zero_and_oversized_examples_get_null_sequence_id(spark):
    rows = [
        (None, None, "mine", 5),
        (9, 1, "mine", 5),
        (3, 3, "mine", 5),
        (4, -1, "mine", 5),
    ]
    examples_df = spark.createDataFrame(
        rows, "length int, loss_tokens int, pool string, offset int"
    )
    packed_df = pack(examples_df, SequenceLimits(4, 4, 2)).select(
        "length", "pool", "sequence_id"
    )
    assert set(packed_df.collect()) == {
        (None, "mine", 0),
        (9, "mine", None),
        (3, "mine", None),
        (4, "mine", 0),
    }


def test_preserves_file_order_when_part_numbers_exceed_zero_padding(spark, tmp_path):
    part_numbers = [7, 20_000, 99_999, 100_000, 1_000_000]
    for part_number in part_numbers:
        arrow_table = pa.table({"doc_id": [part_number], "text": ["word"]})
        pq.write_table(
            arrow_table, tmp_path / f"part-{part_number:05d}-job-c000.parquet"
        )
    vocabulary = Vocabulary.load(spark, "byte_bpe_50k.tiktoken")
    chunks_df = cut_documents(spark.read.parquet(str(tmp_path)), vocabulary)
    packed_df = pack(chunks_df, shard=col("shard"), pool_size=1).orderBy("sequence_id")
    assert [chunk.doc_id for chunk in packed_df.collect()] == part_numbers
