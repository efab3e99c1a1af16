"""Lempel-Ziv fingerprints, whose similarity approximates how well two texts compress together.

Texts are parsed as in LZ78: each phrase is the shortest byte sequence not yet in the dictionary.
The fingerprint is a bottom-k MinHash sketch of that phrase set, and two fingerprints estimate the
Jaccard similarity of the sets (Raff and Nicholas, 2017). No word segmentation is needed, so it
works for any script.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    lit,
    lower,
    lpad,
    sort_array,
    transform,
    try_divide,
)

from fareweather.llm.tasks import Columns, apply_arrow_udf
from fareweather.llm.words import combine_hashes, sanitise_texts, run_bounds

SIGNATURE_SIZE = 128

# Safe as a separator because this byte never occurs in valid UTF-8.
_PHRASE_SEPARATOR = "\xff"


def fingerprint_documents(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Return ``doc_id``, ``n_phrases`` and ``signature`` for each input row.

    Empty input produces empty output.
    """
    fingerprints_df = docs.select(
        "doc_id", phrase_fingerprint("text", size).alias("fingerprint")
    )
    return fingerprints_df.select("doc_id", "fingerprint.*")


def phrase_fingerprint(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the fingerprint of a text as a struct of ``n_phrases`` and ``signature``.

    The signature holds the ``size`` smallest phrase hashes in ascending order. Identical texts have
    identical fingerprints. A null or empty text has no phrases and an empty signature.
    """
    return phrase_fingerprints({"only": text}, size)["only"]


def phrase_fingerprints(
    texts: Mapping[str, Column | str], size: int = SIGNATURE_SIZE
) -> Column:
    """Return a struct with one fingerprint per named text column.

    Texts are deduplicated across all columns within a batch, so each is parsed only once.
    """
    schema = ", ".join(
        f"{name} struct<n_phrases: long, signature: array<int>>" for name in texts
    )
    return apply_arrow_udf(
        partial(_fingerprint_batch, size, list(texts)), schema, *texts.values()
    )


def estimate_jaccard(
    left_signature: Column | str,
    right_signature: Column | str,
    size: int = SIGNATURE_SIZE,
) -> Column:
    """Estimate Jaccard similarity as the fraction of the union's bottom-k hashes in both inputs.

    Returns 1 for two empty texts.
    """
    union_sketch = F.slice(
        sort_array(array_union(left_signature, right_signature)), 1, size
    )
    shared_hashes = array_intersect(
        union_sketch, array_intersect(left_signature, right_signature)
    )
    return coalesce(try_divide(F.size(shared_hashes), F.size(union_sketch)), lit(1.0))


def signature_to_hex(signature: Column | str) -> Column:
    """Encode a signature as a hex string with eight digits per hash."""
    hex_hashes = transform(signature, lambda value: lpad(F.hex(value), 8, "0"))
    return lower(array_join(hex_hashes, ""))


def _fingerprint_batch(size: int, names: list[str], *columns: pa.Array) -> Columns:
    encoded_texts = (
        sanitise_texts(pa.concat_arrays(columns)).cast(pa.binary()).dictionary_encode()
    )
    phrase_counts, signatures = [], []
    for text in encoded_texts.dictionary.to_pylist():
        phrases = _extract_phrases(text)
        checksums = np.fromiter(map(zlib.crc32, phrases), np.uint64, len(phrases))
        hashes = np.sort(
            (combine_hashes(checksums, np.uint64(1)) >> np.uint64(33)).astype(np.int32)
        )
        phrase_counts.append(len(phrases))
        signatures.append(hashes[run_bounds(hashes)[:-1][:size]])
    fields = pa.array(phrase_counts), pa.array(signatures, pa.list_(pa.int32()))
    fingerprints = pa.StructArray.from_arrays(fields, ["n_phrases", "signature"])
    indices_per_column = np.split(encoded_texts.indices.to_numpy(), len(columns))
    return dict(zip(names, map(fingerprints.take, indices_per_column), strict=True))


def _extract_phrases(text: bytes) -> list[bytes]:
    dictionary, phrase = set(), ""
    # In Python, iterating over a Latin-1 string is much faster than slicing bytes.
    for byte in text.decode("latin-1"):
        phrase += byte
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    joined_phrases = _PHRASE_SEPARATOR.join(dictionary).encode("latin-1")
    return (
        joined_phrases.split(_PHRASE_SEPARATOR.encode("latin-1")) if dictionary else []
    )
