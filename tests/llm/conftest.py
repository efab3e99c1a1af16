from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
import tokenizers

from fareweather.llm import frames

PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="session")
def corpus() -> str:
    """Path to a corpus of 1,000 documents, some of them labelled."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test with broadcast joins (small corpus) and again with shuffle joins (large corpus)."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    if request.param == "shuffled":
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
        spark.conf.set(config_key, "-1")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def plain_tokenizer() -> Callable[[str], Callable[[str], list[int]]]:
    """A factory for reference encoders that tokenize whole texts with the file's native library."""

    @cache
    def load_encoder(name: str) -> Callable[[str], list[int]]:
        path = Path(os.environ["TOKENIZER_DIR"], name)
        if path.suffix == ".model":
            return sentencepiece.SentencePieceProcessor(model_file=str(path)).encode
        if path.suffix == ".json":
            tokenizer = tokenizers.Tokenizer.from_file(str(path))
            return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        lines = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding.encode_ordinary

    return load_encoder


@pytest.fixture(scope="session")
def no_corpus(spark, corpus, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("no-corpus")
    for table in "documents.parquet", "labels.parquet":
        spark.read.parquet(f"{corpus}/{table}").limit(0).write.parquet(
            str(corpus_dir / table)
        )
    return str(corpus_dir)
