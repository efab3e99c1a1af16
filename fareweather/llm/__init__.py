"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Invalid UTF-8 bytes are decoded as the replacement character, U+FFFD.
- An operator reads only the columns it references, so other columns may have any name. Operators
  that filter or reorder documents return all input columns unchanged.
- Results are deterministic: they depend on hashes and seeds, so task retries give the same output.
"""
