"""Derived records and archive files. All responses are made up, and some are corrupted on purpose."""

import gzip
import json
import zlib

import pytest
from pyspark.sql import functions as F

from erario.errors import JobError
from erario.llm.warc import (
    derive_records,
    digest,
    format_record,
    parse_record,
    read_archives,
    write_archives,
)
from erario.runtime import create_small_df
from erario.session import temporarily
from tests.llm.made_up import get_executed_plan, with_conflicting_columns
from tests.support import collect_sorted_rows

SAMPLE_HTML = '<title>Café</title><meta name=a content=b><script>x</script><p>Olá <a href="/x?a&amp;b">mundo</a><p>fim'
HTML_CONTENT_TYPE_HEADER = "Content-Type: text/html"


def build_response_record(body: bytes, *http_headers: str, **overrides: str) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    headers = {
        "Type": "response",
        "Record-ID": f"<urn:test:{digest(block)}>",
        "Date": "2026-01-02T03:04:05Z",
        "Target-URI": "https://example.org/é",
        "Block-Digest": digest(block),
        "Payload-Digest": digest(body),
    } | overrides
    return format_record(
        {f"WARC-{name}": value for name, value in headers.items()}, block
    )


def archive(spark, *records):
    return create_small_df(spark, {"record": "binary"}, zip(records))


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(spark):
    record = build_response_record(
        SAMPLE_HTML.encode(),
        HTML_CONTENT_TYPE_HEADER,
        "Set-Cookie: a",
        "set-cookie: b,",
        "\tfolded",
    )
    source = parse_record(record)
    derived_df = derive_records(archive(spark, record))
    metadata, conversion = (
        parse_record(bytes(row.record)) for row in derived_df.collect()
    )

    for derived, sibling in ((metadata, conversion), (conversion, metadata)):
        assert derived.header("WARC-Refers-To") == source.header("WARC-Record-ID")
        assert (
            derived.header("WARC-Concurrent-To")
            == sibling.header("WARC-Record-ID")
            != derived.header("WARC-Record-ID")
        )
        assert derived.header("WARC-Block-Digest") == digest(derived.body)
        assert derived.header("WARC-Refers-To-Payload-Digest") == digest(
            SAMPLE_HTML.encode()
        )
        assert all(
            derived.header(name) == source.header(name)
            for name in ("WARC-Date", "WARC-Target-URI")
        )
    assert (conversion.header("WARC-Type"), conversion.body.decode()) == (
        "conversion",
        "Olá mundo\nfim",
    )
    metadata_json = json.loads(metadata.body)
    assert list(map(tuple, metadata_json["warc_headers"])) == source.headers
    assert metadata_json["http"]["headers"][1:] == [
        ["Set-Cookie", "a"],
        ["set-cookie", "b, folded"],
    ]
    links = [{"tag": "a", "url": "/x?a&b"}]
    meta_tags = [{"name": "a", "content": "b"}]
    assert metadata_json["html"] == {
        "title": "Café",
        "metas": meta_tags,
        "links": links,
    }
    assert digest(
        b""
    ) == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and "Exchange" not in get_executed_plan(
        derived_df
    )


def test_decodes_bodies_using_declared_encodings(spark):
    compressed = gzip.compress("<p>é".encode())
    chunked = b"%x;note\r\n%b\r\n%X\r\n%b\r\n0\r\n\r\n" % (
        5,
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    records = [
        build_response_record(
            chunked,
            HTML_CONTENT_TYPE_HEADER,
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
        ),
        build_response_record(
            b"<p>\xe9", f"{HTML_CONTENT_TYPE_HEADER}; charset=ISO-8859-1"
        ),
        build_response_record(b'<meta charset="latin-1"><p>\xe9'),
        build_response_record(
            "é".encode("utf-8-sig"), "Content-Type: text/plain; charset=unheard-of"
        ),
    ]
    conversions = (
        derive_records(archive(spark, *records))
        .filter("record_type = 'conversion'")
        .collect()
    )
    assert [
        (parse_record(bytes(row.record)).body.decode(), row.problem)
        for row in conversions
    ] == [("é", None)] * 4


@pytest.mark.parametrize(
    ("record", "kinds", "problem"),
    [
        (None, [None], "not a WARC record"),
        (b"", [None], "not a WARC record"),
        (
            build_response_record(b"cut here", HTML_CONTENT_TYPE_HEADER)[:-9],
            [None],
            "shorter",
        ),
        (build_response_record(b"", Type="request"), [], None),
        (
            build_response_record(b"", HTML_CONTENT_TYPE_HEADER),
            ["metadata", "conversion"],
            None,
        ),
        (
            build_response_record(b"<p>word</p>" * 50_000, HTML_CONTENT_TYPE_HEADER),
            ["metadata", "conversion"],
            None,
        ),
        (
            build_response_record(b"\x89PNG", "Content-Type: image/png"),
            ["metadata"],
            None,
        ),
        (
            build_response_record(
                b"plain", HTML_CONTENT_TYPE_HEADER, "Content-Encoding: gzip"
            ),
            ["metadata"],
            "unreadable body",
        ),
        (
            build_response_record(b"right", HTML_CONTENT_TYPE_HEADER).replace(
                b"right", b"wrong"
            ),
            ["metadata", "conversion"],
            "wrong WARC-Payload-Digest",
        ),
    ],
    ids="null empty cut request blank long image not-gzip altered".split(),
)
def test_handles_duplicate_edge_case_records_and_conflicting_columns(
    spark, record, kinds, problem
):
    rows = derive_records(
        with_conflicting_columns(archive(spark, record, record), "record_id problem")
    ).collect()
    assert [row.record_type for row in rows] == kinds * 2 and rows[
        : len(kinds)
    ] == rows[len(kinds) :]
    assert all(
        problem in row.problem if problem else row.problem is None for row in rows
    )


def test_empty_archive_returns_no_rows(spark):
    assert derive_records(archive(spark)).collect() == []


def test_records_round_trip_through_archive_files(spark, tmp_path):
    source_df = archive(
        spark,
        build_response_record(SAMPLE_HTML.encode(), HTML_CONTENT_TYPE_HEADER),
        build_response_record(bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"),
    )
    records_df = source_df.union(derive_records(source_df).select("record"))
    write_archives(records_df.union(archive(spark, None)), str(tmp_path / "out"))
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path / "out"))
    ) == collect_sorted_rows(records_df)


def test_reads_uncompressed_and_per_record_gzip_files_and_reports_truncation(
    spark, tmp_path
):
    records = [
        build_response_record(f"<p>page {i}".encode(), HTML_CONTENT_TYPE_HEADER)
        for i in range(6)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[2:4])))
    (tmp_path / "c.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[4:]))[:-30]
    )
    type_counts_df = (
        derive_records(read_archives(spark, str(tmp_path)))
        .groupBy("record_type")
        .count()
    )
    assert collect_sorted_rows(type_counts_df) == [
        (None, 1),
        ("conversion", 5),
        ("metadata", 5),
    ]


def test_writes_one_gzip_member_per_record_and_rejects_existing_directory(
    spark, tmp_path
):
    records = [
        build_response_record(f"<p>page {i}".encode(), HTML_CONTENT_TYPE_HEADER)
        for i in range(3)
    ]
    output_dir = tmp_path / "área 100%"
    write_archives(archive(spark, *records).coalesce(1), str(output_dir))
    assert [file.name for file in output_dir.glob("[!.]*") if file.stat().st_size] == [
        "part-00000.warc.gz"
    ]
    remaining_bytes = (output_dir / "part-00000.warc.gz").read_bytes()
    for record in records:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        assert decompressor.decompress(remaining_bytes) == record
        remaining_bytes = decompressor.unused_data
    with pytest.raises(JobError, match="exists"):
        write_archives(archive(spark), str(output_dir))
    assert not remaining_bytes and collect_sorted_rows(
        read_archives(spark, str(output_dir))
    ) == collect_sorted_rows(archive(spark, *records))


def test_writing_no_records_creates_directory_that_reads_as_empty(spark, tmp_path):
    write_archives(archive(spark, None), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).collect() == []


def test_streams_file_exceeding_binary_file_max_length(spark, tmp_path):
    record = build_response_record(bytes(1 << 20))
    (tmp_path / "large.warc").write_bytes(record * 10)
    with temporarily(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        size_counts_df = (
            read_archives(spark, str(tmp_path)).groupBy(F.length("record")).count()
        )
        assert collect_sorted_rows(size_counts_df) == [(len(record), 10)]


@pytest.mark.parametrize("length", [-1, 10**15])
def test_reports_invalid_content_length(spark, tmp_path, length):
    malformed_record = (
        f"WARC/1.1\r\nWARC-Record-ID: <x>\r\nContent-Length: {length}\r\n\r\n".encode()
    )
    (tmp_path / "a.warc").write_bytes(
        build_response_record(b"<p>page", HTML_CONTENT_TYPE_HEADER) + malformed_record
    )
    type_counts_df = (
        derive_records(read_archives(spark, str(tmp_path)))
        .groupBy("record_type")
        .count()
    )
    assert collect_sorted_rows(type_counts_df) == [
        (None, 1),
        ("conversion", 1),
        ("metadata", 1),
    ]
