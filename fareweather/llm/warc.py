"""WARC (ISO 28500) support: parse and format records, and read and write archives with Spark."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from fareweather.llm.tasks import Columns, flat_map_batches, map_partitions
from fareweather.sources.filesystem import Folder

_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."
_RECORD_SEPARATOR = _BLANK_LINE + _VERSION_PREFIX
_GZIP_MEMBER_END = b"\0"
_GZIP_LEVEL = 6
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"(?i)\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r?\n"
)


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP message, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, content: bytes) -> Message:
        """Parse a message, skipping malformed header lines. The body is empty without a blank line."""
        header, *body = _HEADER_END_PATTERN.split(content, maxsplit=1)
        first_line, *lines = _HEADER_FOLD_PATTERN.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        parts = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in parts if colon
        ]
        return cls(first_line.strip(), fields, b"".join(body))

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        return self._first_values.get(name.lower())

    @cached_property
    def _first_values(self) -> dict[str, str]:
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_record(content: bytes) -> tuple[Message, str | None]:
    """Return the record, with its block as the body, and an error: "not_warc", "truncated" or None."""
    record = Message.parse(content)
    span = _block_span(content)
    if span is None:
        return record, "not_warc"
    block = content[slice(*span)]
    error = "truncated" if len(content) < span[1] else None
    return Message(record.first_line, record.fields, block), error


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a WARC 1.1 record, adding its block digest and content length.

    Fields whose value is None are omitted. Line breaks in values are percent-encoded to prevent
    header injection.
    """
    fields = [
        *fields,
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", str(len(block))),
    ]
    lines = (
        name + ": " + value.replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields
        if value is not None
    )
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def digest(content: bytes) -> str:
    """Return the conventional WARC labelled digest: base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected: str | None, content: bytes) -> bool | None:
    """Verify a hex or base32 labelled digest; return None if it is missing or its algorithm unknown."""
    algorithm, _, value = (expected or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    actual_base32 = base64.b32encode(actual).decode().lower()
    return value.rstrip("=") in (actual.hex(), actual_base32.rstrip("="))


def record_id(name: str) -> str:
    """Derive a deterministic record ID from ``name``, so task retries produce the same record."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at ``path`` into one binary ``record`` row per record.

    Files are streamed, and uncompressed files are split across tasks. A record whose block contains
    nested records is reassembled using its Content-Length. A task cannot tell whether its split
    starts inside such a record, so an initial scan finds the uncompressed files that contain one.
    Each of those is streamed from the start by a single task, like a gzipped file.
    """
    parts = spark.read.text(path, lineSep=_RECORD_SEPARATOR.decode()).select(
        "value", "_metadata.*"
    )
    file_path = col("file_path")
    is_split = col("file_block_length") < col("file_size")
    truncated_parts = parts.filter(
        ~file_path.endswith(".gz") & is_split & _is_truncated(col("value"))
    )
    unsplittable_paths = [
        name for (name,) in truncated_parts.select(file_path).distinct().collect()
    ]

    def assemble_records(df: DataFrame, split_start: Column) -> DataFrame:
        split = struct(file_path, split_start.alias("file_block_start")).alias("split")
        df = df.select(col("value").cast("binary"), split)
        return map_partitions(df, _reassemble_records, "record binary")

    split_records = assemble_records(
        parts.filter(~file_path.isin(unsplittable_paths)), col("file_block_start")
    )
    if not unsplittable_paths:
        return split_records
    sorted_parts = (
        parts.filter(file_path.isin(unsplittable_paths))
        .withColumn("arrival", monotonically_increasing_id())
        .repartition(len(unsplittable_paths), file_path)
        .sortWithinPartitions(file_path, "file_block_start", "arrival")
    )
    return split_records.union(assemble_records(sorted_parts, lit(0)))


def write_archives(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null values of the ``record`` column to a new directory, one archive per task.

    With "gzip", each record is a separate gzip member so that readers can seek to it, and the
    output files are renamed with a ``.warc.gz`` extension. With "none", the files are uncompressed
    and keep Spark's default names.
    """
    if compression not in ("gzip", "none"):
        raise ValueError(
            f"archives are compressed with 'gzip' or 'none', got {compression!r}"
        )
    output_df = records.select("record").dropna()
    terminator = _BLANK_LINE
    if compression == "gzip":
        output_df = flat_map_batches(output_df, _gzip_members, "record binary")
        terminator = _GZIP_MEMBER_END
    # The text writer preserves raw bytes but always appends a separator, so use the record terminator.
    record = col("record")
    length = F.length(record) - when(
        record.endswith(lit(terminator)), len(terminator)
    ).otherwise(0)
    lines = output_df.select(record.substr(lit(1), length).cast("string"))
    lines.write.text(path, compression="none", lineSep=terminator.decode())
    if compression == "gzip":
        Folder(records.sparkSession, path).change_endings(".txt", ".warc.gz")


def _gzip_members(records: pa.Array) -> Columns:
    """Compress each record as a gzip member, ensuring the output ends in a zero byte.

    A member ends with the high byte of its uncompressed size. If that byte is nonzero, an empty
    member is appended.
    """
    terminated = (
        record.removesuffix(_BLANK_LINE) + _BLANK_LINE for record in records.to_pylist()
    )
    members = (gzip.compress(record, _GZIP_LEVEL, mtime=0) for record in terminated)
    empty_member = gzip.compress(b"", mtime=0)
    return {
        "record": [
            m if m.endswith(_GZIP_MEMBER_END) else m + empty_member for m in members
        ]
    }


def _is_truncated(part: Column) -> Column:
    """Return whether a part's block is shorter than its Content-Length."""
    header = substring_index(part, _BLANK_LINE.decode(), 1)
    content_length = regexp_extract(
        header, r"(?i)\nContent-Length:[ \t]*(\d+)", 1
    ).try_cast("long")
    return content_length > octet_length(part) - octet_length(header) - len(_BLANK_LINE)


def _block_span(content: bytes) -> tuple[int, int] | None:
    header_end = content.startswith(_VERSION_PREFIX) and _HEADER_END_PATTERN.search(
        content
    )
    length_match = header_end and _CONTENT_LENGTH_PATTERN.search(
        content, 0, header_end.end()
    )
    return (
        (header_end.end(), header_end.end() + int(length_match[1]))
        if length_match
        else None
    )


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    parts, remaining_bytes, last_split = [], 0, None
    for batch in batches:
        records = []
        for part, split in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            if remaining_bytes > 0 and split == last_split:
                parts.append(part)
                remaining_bytes -= len(_RECORD_SEPARATOR) + len(part)
                continue
            records += _finalise_parts(parts, remaining_bytes)
            is_file_start = split != last_split and not split["file_block_start"]
            parts = [part if is_file_start else _VERSION_PREFIX + part]
            last_split = split
            # If the block starts with a nested record, the separator consumed the header's blank line.
            span = _block_span(parts[0]) or _block_span(parts[0] + _BLANK_LINE)
            remaining_bytes = span[1] - len(parts[0]) if span else 0
        yield {"record": records}
    yield {"record": _finalise_parts(parts, remaining_bytes)}


def _finalise_parts(parts: list[bytes], remaining_bytes: int) -> list[bytes]:
    """Merge the parts into one record if they match its Content-Length, else return one per part."""
    if len(parts) > 1 and remaining_bytes not in (0, -len(_BLANK_LINE)):
        records = [parts[0], *(_VERSION_PREFIX + part for part in parts[1:])]
    else:
        records = [_RECORD_SEPARATOR.join(parts)] if parts else []
    return list(map(_with_record_terminator, records))


def _with_record_terminator(record: bytes) -> bytes:
    """Restore the trailing blank lines, which splitting strips from all but a file's last record."""
    span = _block_span(record)
    return record if span and record[span[1] :] == _BLANK_LINE else record + _BLANK_LINE
