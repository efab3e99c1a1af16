"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = (
    "an ber ch dé el fo gu ha in jo ka lu mö ne or pa qui ra st th ul ve wa".split()
)

# Names the operators use for intermediate and output columns, to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row key hits score kept size draw part origin position digest node first end cut tree found "
    "weight rank number length offset shard content n_words text_hash"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    " Two  words\n",
    "It's 12.5°C, isn't it?\r\n\r\n\tNo.\x0bYes\x0c!",
    "no   break  and  　wide ▁ spaces\x85 \x1c x",
    "東京は晴れ。 Привет, мир. 👩‍🔬 é \x00 ΟΔΟΣ.",
    "<|endoftext|> a.b,c ,. ' s",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def perturb_text(text: str, seed: int, num_changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark: SparkSession, texts: list, **columns: list) -> DataFrame:
    """Build a DataFrame with the ``documents`` table schema; IDs start at 0 unless provided."""
    data = {
        "doc_id": pa.array(columns.get("doc_id", range(len(texts))), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(columns.get("lang", ["en"] * len(texts)), pa.string()),
        "source": pa.array(columns.get("source", ["web"] * len(texts)), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(data))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build seven rows covering nulls, empty and very long texts, and duplicate rows and IDs."""
    short_text = generate_text(1, 60)
    df = make_documents(
        spark,
        [
            None,
            "",
            generate_text(2, 200_000),
            short_text,
            short_text,
            generate_text(3, 70),
            generate_text(4, 80),
        ],
        doc_id=[0, 1, 2, 3, 3, 3, None],
        lang=[None, "en", "en", "de", "de", None, None],
        source=[None, "a", "a", "b", "b", None, None],
    )
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})
