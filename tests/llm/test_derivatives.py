"""Test WARC round trips and derived records. All pages, including malformed ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest

from fareweather.llm import warc
from fareweather.llm.derivatives import derive_records
from fareweather.llm.markup import Page, parse_html
from fareweather.session import settings_changed

PAGE = (
    '<!DOCTYPE html><title>Caf&eacute;</title><script>var t="</p>";</script><!-- <p>ad -->'
    '<P class="a>b">One <b>bo</b>ld\n word<br>1 < 2 &amp; <a href="/x?a=1&amp;b=2">link</a>'
)


def make_warc_response(
    payload: bytes, *http_fields: str, kind: str = "response", number: int = 0
) -> bytes:
    http_header = "\r\n".join(["HTTP/1.1 200 OK", *http_fields, "", ""]).encode()
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:test:{number}>"),
        ("WARC-Date", "2024-05-06T07:08:09Z"),
        ("WARC-Target-URI", "https://example.org/é"),
        ("WARC-Payload-Digest", warc.digest(payload)),
    ]
    return warc.format_record(fields, http_header + payload)


def table(spark, records):
    rows = [(record, "mine") for record in records]
    return spark.createDataFrame(rows, "record binary, fault string")


def parse_warc_record(record):
    header, _, body = bytes(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    block = body[: int(fields["Content-Length"])]
    assert body == block + b"\r\n\r\n"
    assert (
        base64.b32decode(fields["WARC-Block-Digest"][5:])
        == hashlib.sha1(block).digest()
    )
    return fields, block


def test_derived_records_are_linked_and_preserve_source_headers(spark):
    source = make_warc_response(
        PAGE.encode(), "Content-Type: text/html", "Via: a,\r\n b", "Via: c"
    )
    rows = derive_records(
        table(spark, [source, make_warc_response(b"", kind="request"), source])
    ).collect()
    assert rows[:2] == rows[2:]
    (metadata_fields, metadata), (conversion_fields, text) = (
        parse_warc_record(row.record) for row in rows[:2]
    )
    source_fields = parse_warc_record(source)[0]
    for fields, record_type in (metadata_fields, "metadata"), (
        conversion_fields,
        "conversion",
    ):
        assert fields["WARC-Type"] == record_type
        assert fields["WARC-Refers-To"] == source_fields["WARC-Record-ID"]
        assert (
            fields["WARC-Source-Payload-Digest"] == source_fields["WARC-Payload-Digest"]
        )
        assert all(
            fields[name] == source_fields[name]
            for name in ("WARC-Date", "WARC-Target-URI")
        )
    assert (
        conversion_fields["WARC-Concurrent-To"]
        == metadata_fields["WARC-Record-ID"]
        != conversion_fields["WARC-Record-ID"]
    )
    assert text.decode() == "Café\nOne bold word\n1 < 2 & link"
    metadata = json.loads(metadata)
    assert dict(metadata["warc_fields"]) == source_fields
    assert metadata["http_fields"][1:] == [["Via", "a, b"], ["Via", "c"]]
    assert metadata["digests_match"] == {"block": True, "payload": True}
    assert (metadata["title"], metadata["links"]) == ("Café", ["/x?a=1&b=2"])


def test_payloads_are_decompressed_and_decoded(spark):
    compressed = gzip.compress("é".encode())
    chunked = b"3\r\n%s\r\n%x;x=y\r\n%s\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    sources = [
        make_warc_response(
            chunked, "Transfer-Encoding: chunked", "content-encoding: GZIP"
        ),
        make_warc_response(b"\xe9", "Content-Type: text/plain; charset=ISO-8859-1"),
        make_warc_response(b'<meta charset="windows-1252">\xe9'),
        make_warc_response("é".encode("utf-16")),
        make_warc_response("é".encode(), "Content-Type: text/html; charset=nonsense"),
        make_warc_response(b""),
    ]
    conversions = (
        derive_records(table(spark, sources))
        .filter("record_type = 'conversion'")
        .collect()
    )
    assert [parse_warc_record(row.record)[1].decode() for row in conversions] == [
        "é"
    ] * 5 + [""]


def test_charset_handling_matches_browsers(spark):
    records_by_text = {
        "“5 €”": make_warc_response(
            b"\x935 \x80\x94", "Content-Type: text/html; charset=ISO-8859-1"
        ),
        "é": make_warc_response('<meta charset="utf-16">é'.encode()),
        "ü": make_warc_response(
            "ü".encode("utf-16-le"), "Content-Type: text/html; charset=utf-16le"
        ),
        "镕": make_warc_response(
            "镕".encode("gbk"), "Content-Type: text/html; charset=gb2312"
        ),
        "я": make_warc_response(
            b'<meta charset="koi8-r">\xd1', "Content-Type: text/html; charset=nonsense"
        ),
    }
    conversions = (
        derive_records(table(spark, records_by_text.values()))
        .filter("record_type = 'conversion'")
        .collect()
    )
    assert [parse_warc_record(row.record)[1].decode() for row in conversions] == list(
        records_by_text
    )


def test_invalid_records_produce_metadata_only(spark):
    cases = [
        (None, "not_warc"),
        (b"WARC/1.0\r\nContent-Length: many\r\n\r\n", "not_warc"),
        (make_warc_response(b"cut short")[:-9], "truncated"),
        (
            make_warc_response(b"honest").replace(b"honest", b"forged"),
            "digest_mismatch",
        ),
        (make_warc_response(b"\x89PNG", "Content-Type: image/png"), "not_text"),
        (make_warc_response(b"plain", "Content-Encoding: gzip"), "bad_encoding"),
        (warc.format_record([("WARC-Type", "response")], b"dns answer"), "not_http"),
    ]
    derived_df = derive_records(table(spark, [record for record, _ in cases])).select(
        "record_type", "fault"
    )
    assert derived_df.collect() == [("metadata", fault) for _, fault in cases]
    assert derive_records(table(spark, [])).collect() == []


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archives_round_trip_byte_for_byte(spark, tmp_path, compression):
    nested = make_warc_response(make_warc_response(b"inner") * 2)
    records = [
        make_warc_response(bytes(range(256)) * 9000),
        nested,
        make_warc_response(b"\r\n\r\n"),
        make_warc_response(b""),
        nested,
    ]
    warc.write_archives(
        table(spark, [*records, None]).coalesce(2), str(tmp_path / "a"), compression
    )
    rows = warc.read_archives(spark, str(tmp_path / "a")).collect()
    assert sorted(bytes(row.record) for row in rows) == sorted(records)


def test_each_record_is_written_as_a_separate_gzip_member(spark, tmp_path):
    records = [
        make_warc_response(b"first"),
        make_warc_response(b"x" * (1 << 24)),
        make_warc_response(b""),
    ]
    warc.write_archives(table(spark, records).coalesce(1), str(tmp_path / "a"))
    (archive,) = (tmp_path / "a").glob("part-*.warc.gz")
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == records
    assert [
        row.record for row in warc.read_archives(spark, str(archive)).collect()
    ] == records


def test_reads_split_uncompressed_archives_and_multi_member_gzip(spark, tmp_path):
    records = [make_warc_response(b"x" * n, number=n) for n in range(300)]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert sorted(bytes(row.record) for row in rows) == sorted(records * 2)


def test_nested_records_stay_intact_across_input_splits(spark, tmp_path):
    flat_records = [make_warc_response(bytes(range(256)), number=n) for n in range(40)]
    nested_response = make_warc_response(b"".join(flat_records))
    nested_resource = warc.format_record(
        [("WARC-Type", "resource")], b"".join(flat_records)
    )
    files = {
        "a b.warc": [*flat_records, nested_response, *flat_records],
        "c.warc": [nested_resource, nested_response],
        "d.warc": flat_records,
    }
    for name, records in files.items():
        (tmp_path / name).write_bytes(b"".join(records))
    with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert sorted(bytes(row.record) for row in rows) == sorted(sum(files.values(), []))


def test_decompressed_size_limit_is_configurable(spark):
    source_df = table(
        spark,
        [make_warc_response(gzip.compress(b"a" * 5000), "Content-Encoding: gzip")],
    )
    for max_bytes, expected_faults in (4999, ["too_large"]), (5000, [None, None]):
        assert [
            row.fault
            for row in derive_records(source_df, max_unpacked_bytes=max_bytes).collect()
        ] == expected_faults


def test_format_record_prevents_header_injection():
    record = warc.format_record([("WARC-Target-URI", "a\r\nWARC-Type: forged")], b"")
    assert "WARC-Type" not in parse_warc_record(record)[0]


@pytest.mark.parametrize("opened", ["<!--", "<script>", '<a b="', "<a "])
def test_unclosed_markup_is_parsed_in_linear_time(opened):
    assert parse_html("seen" + opened * 200_000) == Page("seen", None, [])


def test_character_references_accept_any_number_of_digits():
    zero_padded, out_of_range = f"&#{'0' * 5000}233;", f"&#{'9' * 5000};"
    page = parse_html(f'{zero_padded} {out_of_range} <a href="{zero_padded}">')
    assert page == Page("é \N{REPLACEMENT CHARACTER}", None, ["é"])
