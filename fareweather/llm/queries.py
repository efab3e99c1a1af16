"""Queries that run the LLM operators on a data directory's ``documents`` and ``labels`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from fareweather.llm import (
    fertility,
    mixing,
    near_duplicates,
    packing,
    repeated_spans,
    resampling,
    toxicity,
)
from fareweather.llm.frames import materialise_and_join
from fareweather.llm.vocabularies import Vocabulary

TRAINING_VOCABULARY = "word_bpe_49k.json"
FERTILITY_VOCABULARIES = {
    "pieces": "piece_bpe_32k.model",
    "bytes": "byte_bpe_multi_50k.tiktoken",
}

_NUM_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def is_held_out() -> Column:
    """Flag a 20% holdout set by the CRC32 of ``doc_id``. Its labels are never used for training."""
    return (crc32(col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out())


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.train_model(
        read_documents(spark, data_dir), read_training_labels(spark, data_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a lexicon learned from the training labels."""
    model = train_toxicity_model(spark, data_dir)
    return toxicity.score_toxicity(read_documents(spark, data_dir), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "n_hits",
        "n_mentions",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% Jaccard similarity of three-word shingles, keeping one per group."""
    config = near_duplicates.LSHForestConfig(shingle_words=3, percent=85)
    return near_duplicates.duplicate_groups(read_documents(spark, data_dir), config)


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences, with a checksum of each chunk's token ids."""
    vocabulary = Vocabulary.load(spark, TRAINING_VOCABULARY, tokenizers)
    chunks = packing.cut_documents(read_documents(spark, data_dir), vocabulary)
    chunks = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack(chunks, shard=col("shard")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def fertility_verdicts(
    spark: SparkSession, data_dir: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Evaluate every document on length, repetition and fertility under two tokenizers."""
    vocabularies = {
        name: Vocabulary.load(spark, file_name, tokenizers)
        for name, file_name in FERTILITY_VOCABULARIES.items()
    }
    evaluated = fertility.evaluate_fertility(
        read_documents(spark, data_dir), vocabularies
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return evaluated.select(*leading_cols, *evaluated.drop(*leading_cols).columns)


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents resembling those labelled high quality, using importance resampling.

    The sampling fraction is the fraction of training labels that are high quality. If there are no
    quality labels, every document is kept.
    """
    docs = read_documents(spark, data_dir)
    labels = read_training_labels(spark, data_dir)
    high_quality_ids = labels.filter("quality = 1").select("doc_id").distinct()
    target = materialise_and_join(
        docs.select("doc_id", "text"), high_quality_ids, "doc_id"
    )
    log_ratios = resampling.compute_log_ratios(
        resampling.ngram_counts(target), resampling.ngram_counts(docs)
    )
    (fraction,) = labels.selectExpr("coalesce(avg(int(quality = 1)), 1D)").first()
    return resampling.resample(docs, log_ratios, fraction).withColumn(
        "held_out", is_held_out()
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50 or more words found in an earlier document, and hash the remaining words."""
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    return repeated_spans.remove_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a budget of 150% of the corpus to sources as a curriculum, cycling weights 3, 1, 2."""
    return mixing.allocate_word_budget(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
