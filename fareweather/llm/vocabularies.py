"""A common interface to public tokenizers that caches the encoding of each distinct pre-token.

A text can be split safely before a space or line feed that follows a non-whitespace character, and
before a comma or full stop that follows a letter: the supported tokenizers never merge across
those boundaries. The substrings between split points are called pre-tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import batched, chain, cycle
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from fareweather.errors import MissingConfigError
from fareweather.llm.tasks import to_list_array
from fareweather.llm.words import (
    lengths_to_bounds,
    sanitise_texts,
    strings_from_offsets,
    utf8_bytes,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# U+2581 represents a space in SentencePiece, and U+180E was whitespace in older Unicode versions.
SAFE_SPLIT_PATTERN = re.compile(r"(?<=[^\s\u2581\u180e])(?=[ \n])|(?<=[a-z])(?=[,.])")

# Pre-tokenization pattern for byte-level BPE vocabularies; rank files do not include it.
_TIKTOKEN_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# That pattern causes a stack overflow in tiktoken on a million whitespace characters. Long runs
# are therefore split out first, at the boundaries the pattern would use, and encoded without it.
_LONG_WHITESPACE_CHARS = 1000
_LONG_WHITESPACE_PATTERN = regex.compile(
    rf"(?<!\s)(\s{{{_LONG_WHITESPACE_CHARS},}})(?!\S)"
)
_NO_SPLIT_PATTERN = r"(?s).+"

_PROBE_TEXT = " It's  one of the 1234 naïve tests.\n\n  Of the  END:\n東京 ▁ x \n"
_REMEMBERED_BYTES = 64 << 20
_ENCODE_BATCH_SIZE = 256

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_EncodeFn = Callable[[list[str]], pa.ListArray]
_encoder_cache: dict[str, Encoder] = {}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file broadcast to the executors, so they do not need a local copy."""

    suffix: str
    digest: str
    content: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> Vocabulary:
        """Load a ``.json`` (tokenizers), ``.tiktoken`` or ``.model`` (SentencePiece) file.

        ``folder`` is a local path or a URI that Spark can read. It defaults to the
        ``TOKENIZER_DIR`` environment variable.
        """
        if not (folder := folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
            raise MissingConfigError(
                f"name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        if (suffix := Path(name).suffix) not in _ENCODER_LOADERS:
            raise ValueError(
                f"{name} is not a file of type {', '.join(_ENCODER_LOADERS)}"
            )
        if urlsplit(folder).scheme:
            file_df = spark.read.format("binaryFile").load(f"{folder}/{name}")
            content = bytes(file_df.first().content)
        else:
            content = Path(folder, name).read_bytes()
        digest = hashlib.sha256(content).hexdigest()
        return cls(suffix, digest, spark.sparkContext.broadcast(content))

    def encoder(self) -> Encoder:
        """Return the encoder for this file, cached per process."""
        if self.digest not in _encoder_cache:
            _encoder_cache[self.digest] = _ENCODER_LOADERS[self.suffix](
                self.content.value
            )
        return _encoder_cache[self.digest]


@dataclass(frozen=True)
class EncodedBatch:
    """Token ids grouped by pre-token. Text ``t`` spans pre-tokens ``bounds[t]:bounds[t + 1]``."""

    pretokens: pa.Array
    ids_by_pretoken: pa.ListArray
    bounds: np.ndarray

    @property
    def ids(self) -> np.ndarray:
        return self.ids_by_pretoken.values.to_numpy()

    @property
    def id_bounds(self) -> np.ndarray:
        """Start offset of each text in ``ids``, followed by the end offset of the last text."""
        return self.ids_by_pretoken.offsets.to_numpy()[self.bounds].astype(np.int64)


class Encoder:
    """Produces the same ids as the underlying tokenizer, using a size-bounded pre-token cache.

    ``encode_parts`` encodes strings that start and end at safe split points. ``lead`` is the prefix
    the tokenizer adds to non-empty text. ``fallback_ids`` are the byte-fallback tokens, which hold
    only part of a multi-byte character.
    """

    def __init__(
        self, encode_parts: _EncodeFn, fallback_ids: list[int], lead: str = ""
    ) -> None:
        self.encode_parts = encode_parts
        self.fallback_ids = fallback_ids
        self.lead = lead
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        texts = sanitise_texts(texts)
        if self.lead:
            prefixed_texts = pc.binary_join_element_wise(self.lead, texts, "")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed_texts)
        data, text_offsets = utf8_bytes(texts)
        split_offsets = _find_safe_split_offsets(data, text_offsets)
        pretokens = strings_from_offsets(data, split_offsets)
        dict_encoded = pretokens.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return EncodedBatch(
            pretokens, ids, np.searchsorted(split_offsets, text_offsets)
        )

    def checked(self, expected_ids: list[int]) -> Encoder:
        """Return ``self``, or raise if the probe text shows the tokenizer merges across split points."""
        if self.encode(pa.array([_PROBE_TEXT])).ids.tolist() != expected_ids:
            raise ValueError(
                "this tokenizer merges across white space, which is not supported"
            )
        return self

    def _ids_of(self, distinct_pretokens: pa.Array) -> pa.ListArray:
        if self._known.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        matches = pc.index_in(self._known, value_set=distinct_pretokens)
        cache_indices = np.full(len(distinct_pretokens), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        new_pretokens = distinct_pretokens.take(cache_misses)
        new_ids = map(
            self.encode_parts,
            map(list, batched(new_pretokens.to_numpy(False), _ENCODE_BATCH_SIZE)),
        )
        # Append the ids first, so an encoding failure cannot leave a cached pre-token without ids.
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        self._known = pa.concat_arrays([self._known, new_pretokens])
        return self._known_ids.take(cache_indices)


def _find_safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets of the text boundaries and most ``SAFE_SPLIT_PATTERN`` matches.

    Non-ASCII whitespace starts with byte C2, E1, E2 or E3, so no split is made after any character
    that starts with one of those bytes.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    is_split = np.zeros(len(data) + 1, bool)
    whitespace_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_byte, prev_byte2, prev_byte3 = (
        padded[3 - lag :][whitespace_offsets] for lag in (1, 2, 3)
    )
    is_split[whitespace_offsets] = (
        (prev_byte > ord(" "))
        & (prev_byte2 != 0xC2)
        & ((prev_byte3 < 0xE1) | (prev_byte3 > 0xE3))
    )
    punctuation_offsets = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    prev_byte = padded[2:][punctuation_offsets]
    is_split[punctuation_offsets] = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _load_huggingface_encoder(content: bytes) -> Encoder:
    # Disable parallelism because Spark allocates one core per task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.decoder = tokenizer.decoder or tokenizers.decoders.ByteLevel()

    def encode(parts: list[str]) -> pa.ListArray:
        # One batched call is much cheaper than one call per part.
        encoding = tokenizer.encode(
            parts, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(parts)
        )
        return to_list_array(
            np.array(encoding.ids, np.int32), lengths_to_bounds(token_counts)
        )

    fallback_ids = _find_fallback_ids(tokenizer.decode, tokenizer.get_vocab_size())
    probe_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    return Encoder(encode, fallback_ids).checked(probe_ids)


def _load_tiktoken_encoder(content: bytes) -> Encoder:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    @cache
    def get_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    tokenizer = get_encoding(_TIKTOKEN_SPLIT_PATTERN)

    def encode_long(part: str) -> list[int]:
        segments = zip(
            cycle([_TIKTOKEN_SPLIT_PATTERN, _NO_SPLIT_PATTERN]),
            _LONG_WHITESPACE_PATTERN.split(part),
        )
        ids = (
            get_encoding(pattern).encode_ordinary(segment)
            for pattern, segment in segments
        )
        return list(chain.from_iterable(ids))

    def encode(parts: list[str]) -> pa.ListArray:
        all_short = max(map(len, parts), default=0) < _LONG_WHITESPACE_CHARS
        encode_fn = tokenizer.encode_ordinary if all_short else encode_long
        return pa.array(map(encode_fn, parts), _TOKEN_IDS_TYPE)

    fallback_ids = _find_fallback_ids(tokenizer.decode, len(ranks))
    return Encoder(encode, fallback_ids).checked(tokenizer.encode_ordinary(_PROBE_TEXT))


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=content)
    # SentencePiece prepends a space to its input. Add a line feed to absorb it, then drop those ids.
    n_prefix_tokens = len(tokenizer.encode("\n"))

    def encode(parts: list[str]) -> pa.ListArray:
        prefixed_ids = tokenizer.encode(["\n" + part for part in parts], num_threads=1)
        return pa.array(
            [ids[n_prefix_tokens:] for ids in prefixed_ids], _TOKEN_IDS_TYPE
        )

    fallback_ids = _find_fallback_ids(tokenizer.decode, tokenizer.vocab_size())
    return Encoder(encode, fallback_ids, lead=" ").checked(
        tokenizer.encode(_PROBE_TEXT)
    )


def _find_fallback_ids(decode: Callable[[list[int]], str], size: int) -> list[int]:
    return [
        token_id
        for token_id in range(size)
        if "\N{REPLACEMENT CHARACTER}" in decode([token_id])
    ]


_ENCODER_LOADERS = {
    ".json": _load_huggingface_encoder,
    ".tiktoken": _load_tiktoken_encoder,
    ".model": _load_sentencepiece_encoder,
}
