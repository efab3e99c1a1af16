"""Word, symbol and repetition counts for a batch of texts."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from fareweather.llm.tasks import Columns
from fareweather.llm.words import (
    WHITESPACE,
    WordBatch,
    lengths_to_bounds,
    ngram_hashes,
    segment_sums,
    utf8_bytes,
)

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string"
)

SYMBOLS = b"#*$%&|<>"
SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Thai",
    "Han",
    "Hiragana",
    "Katakana",
    "Hangul",
)

_REPEAT_NGRAM_SIZE = 3


def count(texts: pa.Array) -> Columns:
    """Compute statistics for each text. ``texts`` must not contain nulls.

    - ``n_words``, ``word_chars``: words split on ASCII whitespace, and their total code points;
    - ``n_symbols``: occurrences of the characters in ``SYMBOLS``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    - ``script``: the dominant script, "Other" if not in ``SCRIPTS``, or null if there are no letters.
    """
    words = WordBatch.of(texts)
    char_counts = pc.utf8_length(texts).to_numpy()
    whitespace_counts = pc.binary_length(texts).to_numpy() - segment_sums(
        words.ends - words.starts, words.bounds
    )
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    return {
        "n_words": words.counts,
        "word_chars": char_counts - whitespace_counts,
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts
        ],
        "n_dup_lines": list(map(_count_duplicate_lines, encoded_texts)),
        "n_repeat_words": _count_repeated_words(words),
        "script": _detect_dominant_scripts(texts, char_counts),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    hashes = ngram_hashes(words.ids.astype(np.uint64), _REPEAT_NGRAM_SIZE)
    is_repeat_start = np.zeros(len(words.ids), bool)
    for start, length in zip(words.bounds.tolist(), words.counts.tolist()):
        if length > _REPEAT_NGRAM_SIZE:
            order = start + np.argsort(
                hashes[start : start + length - _REPEAT_NGRAM_SIZE + 1]
            )
            duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
            is_repeat_start[order[duplicates]] = is_repeat_start[
                order[duplicates + 1]
            ] = True
    in_repeat = is_repeat_start.copy()
    for shift in range(1, _REPEAT_NGRAM_SIZE):
        in_repeat[shift:] |= is_repeat_start[:-shift]
    return segment_sums(in_repeat, words.bounds)


def _detect_dominant_scripts(
    texts: pa.Array, char_counts: np.ndarray
) -> list[str | None]:
    utf32_bytes = utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    script_ids = _build_script_lookup().take(np.frombuffer(utf32_bytes, "<u4"))
    script_names = (*SCRIPTS, "Other")
    letter_counts = (
        np.bincount(ids, minlength=2)[1:]
        for ids in np.split(script_ids, lengths_to_bounds(char_counts)[1:-1])
    )
    return [
        script_names[counts.argmax()] if counts.any() else None
        for counts in letter_counts
    ]


@cache
def _build_script_lookup() -> np.ndarray:
    """Build a lookup table from code point to 1-based script index, with 0 for non-letters."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    lookup = np.zeros(len(all_chars), np.uint8)
    char_classes = [rf"[\p{{L}}&&\p{{{script}}}]" for script in SCRIPTS] + [r"\p{L}"]
    for script_id, char_class in reversed(list(enumerate(char_classes, start=1))):
        for match in regex.finditer(f"{char_class}+", all_chars, regex.VERSION1):
            lookup[match.start() : match.end()] = script_id
    return lookup
