"""Derive metadata and plain-text records from WARC response records.

These are the records that crawls publish as WAT and WET files. Each references its source response
and includes that response's payload digest, so the text can be traced and verified.
"""

from __future__ import annotations

import codecs
import json
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from fareweather.llm import warc
from fareweather.llm.markup import Page, parse_html
from fareweather.llm.tasks import Columns, flat_map_batches
from fareweather.llm.warc import Message

_OUTPUT_COLUMNS = {
    "record_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "target_uri": "string",
    "source_digest": "string",
    "fault": "string",
    "record": "binary",
}

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_CHARSET_PATTERN = re.compile(rb"""(?i)charset\s*=\s*["']?([\w.:-]+)""")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9A-Fa-f]{1,15})[^\n]*\n")
# HTML must declare its encoding within this many bytes.
_CHARSET_SNIFF_BYTES = 1024
# Encodings that browsers decode using a superset, keyed by Python codec name.
_ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}


class _UnreadablePayloadError(ValueError):
    """Raised when a payload cannot be converted to text. The message is the fault code."""


def derive_records(
    records: DataFrame, max_unpacked_bytes: int = 256 << 20
) -> DataFrame:
    """Derive a metadata and a conversion record from each response in the binary ``record`` column.

    Returns one row per derived record, with ``record_type``, ``record_id``, ``refers_to``,
    ``target_uri``, ``source_digest`` (of the response payload), ``fault`` and the serialised
    ``record``.

    The metadata record is JSON containing the response's WARC and HTTP headers in their original
    order, the digest verification results, and the page's title and links. The conversion record
    contains the UTF-8 text, which may be empty.

    If text cannot be extracted, only the metadata record is emitted, with one of these fault codes:
    "truncated", "not_http", "digest_mismatch", "not_text", "bad_encoding", "too_large" (the payload
    decompresses to more than ``max_unpacked_bytes``) or "not_warc" (a null or malformed record).

    Other record types are skipped. Duplicate rows produce identical records with identical IDs,
    and empty input produces empty output. No shuffle is required.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _OUTPUT_COLUMNS.items()
    )
    return flat_map_batches(
        records.select("record"), partial(_derive_batch, max_unpacked_bytes), schema
    )


def _derive_batch(max_bytes: int, records: pa.Array) -> Columns:
    rows = [
        row
        for record in records.to_pylist()
        for row in _derive_from_record(record or b"", max_bytes)
    ]
    return {name: [row[i] for row in rows] for i, name in enumerate(_OUTPUT_COLUMNS)}


def _derive_from_record(raw_record: bytes, max_bytes: int) -> Iterator[tuple]:
    source, fault = warc.parse_record(raw_record)
    if fault != "not_warc" and source.get("WARC-Type") != "response":
        return
    response = Message.parse(source.body)
    digest_checks = {
        "block": warc.digest_matches(source.get("WARC-Block-Digest"), source.body),
        "payload": _payload_digest_matches(source.get("WARC-Payload-Digest"), response),
    }
    page = None
    try:
        if not fault:
            page = _parse_response(
                response, max_bytes, is_intact=False not in digest_checks.values()
            )
    except _UnreadablePayloadError as error:
        fault = str(error)

    metadata = {
        "warc_fields": source.fields,
        "http_status_line": response.first_line,
        "http_fields": response.fields,
        "payload_bytes": len(response.body),
        "digests_match": digest_checks,
        "fault": fault,
        "title": page and page.title,
        "links": page and page.links,
    }
    blocks = {"metadata": ("application/json", json.dumps(metadata).encode())}
    if page:
        blocks["conversion"] = "text/plain; charset=utf-8", page.text.encode(
            errors="replace"
        )

    refers_to, uri, date = map(
        source.get, ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
    )
    source_digest = source.get("WARC-Payload-Digest") or warc.digest(response.body)
    concurrent_to = None
    for record_type, (content_type, block) in blocks.items():
        record_id = warc.record_id(
            f"{record_type} of {refers_to or warc.digest(raw_record)}"
        )
        headers = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
            ("WARC-Refers-To", refers_to),
            ("WARC-Concurrent-To", concurrent_to),
            ("WARC-Source-Payload-Digest", source_digest),
            ("Content-Type", content_type),
        ]
        yield record_type, record_id, refers_to, uri, source_digest, fault, warc.format_record(
            headers, block
        )
        concurrent_to = record_id


def _payload_digest_matches(
    expected_digest: str | None, response: Message
) -> bool | None:
    """Check the digest against the raw payload, then the dechunked one. Crawlers hash either."""
    matches = warc.digest_matches(expected_digest, response.body)
    return (
        warc.digest_matches(expected_digest, _dechunk_payload(response))
        if matches is False
        else matches
    )


def _parse_response(response: Message, max_bytes: int, is_intact: bool) -> Page:
    if not response.first_line.startswith("HTTP/"):
        raise _UnreadablePayloadError("not_http")
    if not is_intact:
        raise _UnreadablePayloadError("digest_mismatch")
    content_type = (response.get("Content-Type") or _HTML_TYPES[0]).lower()
    if not content_type.startswith((*_HTML_TYPES, "text/")):
        raise _UnreadablePayloadError("not_text")
    content_encoding = (response.get("Content-Encoding") or "").lower()
    payload = _decompress_payload(
        _dechunk_payload(response), content_encoding, max_bytes
    )
    text = _decode_payload(payload, content_type)
    return (
        parse_html(text)
        if content_type.startswith(_HTML_TYPES)
        else Page(text, None, [])
    )


def _dechunk_payload(response: Message) -> bytes:
    """Decode chunked transfer encoding, returning the body unchanged if it is not validly chunked.

    Some crawlers store the dechunked payload but keep the ``Transfer-Encoding: chunked`` header.
    """
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(response.body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        if offset == size_match.end():
            return b"".join(chunks)
        chunks.append(response.body[size_match.end() : offset])
    return response.body


def _decompress_payload(payload: bytes, content_encoding: str, max_bytes: int) -> bytes:
    if content_encoding in ("", "identity") or not payload:
        return payload
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        # Try a gzip or zlib header first, then the raw deflate stream that some servers send.
        for wbits in zlib.MAX_WBITS | 32, -zlib.MAX_WBITS:
            decompressor = zlib.decompressobj(wbits)
            try:
                decompressed = decompressor.decompress(payload, max_bytes + 1)
            except zlib.error:
                continue
            if len(decompressed) > max_bytes:
                raise _UnreadablePayloadError("too_large")
            if decompressor.eof:
                return decompressed
    raise _UnreadablePayloadError("bad_encoding")


def _decode_payload(payload: bytes, content_type: str) -> str:
    """Decode using the BOM, HTTP header charset or in-page charset, in that order; else UTF-8."""
    if payload.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return payload.decode("utf-16", "replace")
    if payload.startswith(codecs.BOM_UTF8):
        return payload.decode("utf-8-sig", "replace")
    header_match = _CHARSET_PATTERN.search(content_type.encode())
    page_match = _CHARSET_PATTERN.search(payload, 0, _CHARSET_SNIFF_BYTES)
    for match in filter(None, (header_match, page_match)):
        with suppress(LookupError, UnicodeError):
            codec_name = codecs.lookup(match[1].decode()).name
            # The in-page declaration was matched as ASCII, so ignore it if it names an
            # ASCII-incompatible encoding such as UTF-16.
            if (
                match is header_match
                or match[0].decode(codec_name) == match[0].decode()
            ):
                return payload.decode(
                    _ENCODING_SUPERSETS.get(codec_name, codec_name), "replace"
                )
    return payload.decode(errors="replace")
