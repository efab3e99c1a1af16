"""Test encoders and incremental token tree updates against re-tokenizing the full text."""

import os
import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from fareweather.llm import vocabularies
from fareweather.llm.token_counts import apply_edits, replay_log, build_token_trees
from fareweather.llm.vocabularies import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    generate_text,
)

TOKENIZER_FILES = [
    "word_bpe_49k.json",
    "byte_bpe_50k.json",
    "byte_bpe_50k.tiktoken",
    "piece_bpe_32k.model",
]
EDIT_LOG_SCHEMA = "doc_id long, number int, start long, removed long, inserted string"
TEXT_FRAGMENTS = [*"  \n\n\t.,'sa1Z!é東 ▁́", "the", " of", "ing", "'ll", "...", "\r\n"]


def random_text(rng: random.Random, length: int) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=length))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoder_matches_reference_tokenizer(spark, plain_tokenizer, monkeypatch, name):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_BYTES", 1000)
    encoder = Vocabulary.load(spark, name).encoder()
    rng = random.Random(1)
    for _ in range(3):
        texts = [
            *EDGE_CASE_TEXTS,
            generate_text(1, 500),
            *(random_text(rng, n % 40) for n in range(1000)),
        ]
        encoded = encoder.encode(pa.array(texts))
        for text, start, end in zip(texts, encoded.id_bounds, encoded.id_bounds[1:]):
            assert encoded.ids[start:end].tolist() == plain_tokenizer(name)(
                text or ""
            ), repr(text)


def test_encodes_arbitrarily_long_whitespace_runs(spark, plain_tokenizer):
    encoder = Vocabulary.load(spark, TOKENIZER_FILES[2]).encoder()
    reference_encode = plain_tokenizer(TOKENIZER_FILES[2])
    runs = [
        whitespace * 3001
        for whitespace in (" ", "\n", "\r\n", "\n\n ", "\xa0", "\x1c", "\n\x85\n")
    ]
    for run, suffix in product(
        runs, ["", "word", " word", "'s", "\x1f", "." + "\n" * 2000]
    ):
        text = f"start{run}{suffix}"
        assert encoder.encode(pa.array([text])).ids.tolist() == reference_encode(text)
    # The underlying tokenizer fails on a run this long when called directly.
    ids = encoder.encode(pa.array(["a" + "\n" * 1_200_001 + "b"])).ids.tolist()
    assert ids == reference_encode("a") + reference_encode(
        "\n\n"
    ) * 600_000 + reference_encode("\nb")


def test_encoder_recovers_after_a_failed_call():
    def encode_as_lengths(parts: list[str]) -> pa.Array:
        if "refused" in parts:
            raise MemoryError
        return pa.array([[len(part)] for part in parts], pa.list_(pa.int32()))

    encoder = vocabularies.Encoder(encode_as_lengths, [])
    with pytest.raises(MemoryError):
        encoder.encode(pa.array(["refused"]))
    assert encoder.encode(pa.array(["a bc"])).ids.tolist() == [1, 3]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_track_random_edits_across_two_replays(
    spark, plain_tokenizer, name
):
    vocabulary = Vocabulary.load(spark, name)
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 9 * n) for n in range(40))]
    texts += [random_text(rng, 12 * n) for n in range(60)]
    trees_df = build_token_trees(make_documents(spark, texts), vocabulary)
    texts = [text or "" for text in texts]
    for _ in range(2):
        previous_texts, edit_log = list(texts), []
        for doc_id in range(len(texts)):
            for edit_number in range(doc_id % 25):
                start = rng.choice(
                    [0, len(texts[doc_id]), *[rng.randint(0, len(texts[doc_id]))] * 8]
                )
                removed = rng.choice([0, 0, 0, 1, 1, 2, 9, 300])
                inserted = random_text(rng, rng.choice([0, 0, 1, 1, 2, 5, 600]))
                texts[doc_id] = (
                    texts[doc_id][:start] + inserted + texts[doc_id][start + removed :]
                )
                edit_log.append((doc_id, edit_number, start, removed, inserted))
        trees_df = replay_log(
            trees_df,
            spark.createDataFrame(edit_log + edit_log[:9], EDIT_LOG_SCHEMA),
            vocabulary,
        )
        for row in trees_df.collect():
            assert row.text == texts[row.doc_id]
            assert row.n_tokens == len(plain_tokenizer(name)(row.text))
            assert row.n_tokens_before == len(
                plain_tokenizer(name)(previous_texts[row.doc_id])
            )


def test_small_edit_is_encoded_incrementally_and_handles_edge_case_rows(
    spark, plain_tokenizer
):
    vocabulary = Vocabulary.load(spark, TOKENIZER_FILES[2])
    edits = expr("array(named_struct('start', 5000, 'removed', 3, 'inserted', ' x'))")
    rows = apply_edits(
        build_token_trees(make_edge_case_documents(spark), vocabulary),
        edits,
        vocabulary,
    ).collect()
    assert len(rows) == 7
    for row in rows:
        assert row.n_tokens == len(plain_tokenizer(TOKENIZER_FILES[2])(row.text))
        assert row.n_chars_encoded < 600


def test_out_of_range_edits_are_clamped_and_null_edits_are_ignored(spark):
    vocabulary = Vocabulary.load(spark, TOKENIZER_FILES[3])
    edit_log = [
        (0, 0, -4, 2, None),
        (1, 0, 99, -1, "!"),
        (2, None, None, None, None),
        (None, 0, 0, 9, ""),
    ]
    trees_df = build_token_trees(make_documents(spark, ["a cab"] * 4), vocabulary)
    edited_df = replay_log(
        trees_df, spark.createDataFrame(edit_log, EDIT_LOG_SCHEMA), vocabulary
    ).orderBy("doc_id")
    assert [row.text for row in edited_df.collect()] == [
        "cab",
        "a cab!",
        "a cab",
        "a cab",
    ]
    assert (
        replay_log(
            trees_df.limit(0), spark.createDataFrame([], EDIT_LOG_SCHEMA), vocabulary
        ).collect()
        == []
    )


def test_loads_vocabulary_from_storage_uri(spark):
    vocabulary_from_uri = Vocabulary.load(
        spark, TOKENIZER_FILES[3], f"file://{os.environ['TOKENIZER_DIR']}"
    )
    assert (
        vocabulary_from_uri.digest == Vocabulary.load(spark, TOKENIZER_FILES[3]).digest
    )


def test_multi_pass_replay_matches_single_pass(spark, plain_tokenizer):
    name = "byte_bpe_50k.tiktoken"
    texts = [generate_text(1, 80), generate_text(2, 80), None]
    edits = [(0, n, 7 * n, n % 3, f" {n},") for n in range(40)] + [(1, 0, 5, 2, "x")]
    edit_log_df = spark.createDataFrame(
        [*edits[::-1], *edits[:3], (None, 0, 0, 9, "lost"), (99, 0, 0, 9, "lost")],
        "doc_id long, number int, start int, removed int, inserted string",
    )
    vocabulary = Vocabulary.load(spark, name)
    trees_df = build_token_trees(make_documents(spark, texts), vocabulary)
    multi_pass_rows = sorted(
        replay_log(trees_df, edit_log_df, vocabulary, edits_per_pass=15).collect()
    )
    assert multi_pass_rows == sorted(
        replay_log(trees_df, edit_log_df, vocabulary).collect()
    )
    for doc_id, _, start, removed, inserted in edits:
        texts[doc_id] = (
            texts[doc_id][:start] + inserted + texts[doc_id][start + removed :]
        )
    assert [(row.text, row.n_tokens) for row in multi_pass_rows] == [
        (text or "", len(plain_tokenizer(name)(text or ""))) for text in texts
    ]
