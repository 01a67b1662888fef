"""Read and write WARC web archives (ISO 28500), and derive metadata and text records from responses.

An archive is a DataFrame with one uncompressed record per row in the binary column ``record``. Records are
processed independently, so there is no shuffle. Derived records depend only on their source, so a retried task
writes the same bytes.
"""

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from erario import storage
from erario.errors import JobError
from erario.llm.corpus import map_slices
from erario.llm.markup import Page, line_text, parse_html
from erario.runtime import ship_package
from erario.sources.files import resolve_file_system

RECORD_END = b"\r\n\r\n"
# A body that would decompress to more than this is reported as a problem, to avoid exhausting task memory.
MAX_DECOMPRESSED_BYTES = 256 << 20

_BUFFER_BYTES = 4 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_EMPTY_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
# The attribute that holds the linked URL for each HTML tag.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "embed": "src",
    "form": "action",
    "img": "src",
    "link": "href",
}


class Message(NamedTuple):
    """A WARC record or an HTTP message. Header order, case and duplicates are preserved."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    def header(self, name: str) -> str | None:
        """Return the first value of a header, matching its name case-insensitively."""
        name = name.lower()
        return next((value for key, value in self.headers if key.lower() == name), None)


class DerivedRecord(NamedTuple):
    """An output row of ``derive_records``."""

    refers_to: str | None = None
    target_uri: str | None = None
    payload_digest: str | None = None
    record_type: str | None = None
    record_id: str | None = None
    block_digest: str | None = None
    record: bytes | None = None
    problem: str | None = None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``record`` from the uncompressed or gzipped files under ``path``.

    Tasks stream their files through Arrow's file systems, so memory use does not depend on file size. If a file
    is truncated or corrupt, its last row is the fragment where reading stopped, which ``derive_records`` reports.
    Storage errors fail the task instead.
    """

    def read_partition(files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in (
            record
            for batch in files
            for uri in batch["uri"].to_pylist()
            for record in _read_records(uri)
        ):
            buffer.append(record)
            buffered_bytes += len(record)
            if buffered_bytes >= _BUFFER_BYTES:
                yield pa.record_batch({"record": pa.array(buffer, pa.binary())})
                buffer, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(buffer, pa.binary())})

    ship_package(spark)
    # Spark lists the files and partitions them by size; column pruning keeps it from reading their content.
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(col("_metadata.file_path").alias("uri"))
    )
    return files.mapInArrow(read_partition, "record binary")


def write_archives(records: DataFrame, path: str) -> None:
    """Write the non-null records to a new directory, as one ``part-NNNNN.warc.gz`` per non-empty partition.

    Each record is a separate gzip member, so that readers can seek to it. A file is moved to its final name only
    once complete, and a retried task overwrites it. ``_SUCCESS`` marks a complete directory.
    """
    spark = records.sparkSession
    if storage.exists(spark, path):
        raise JobError(f"{path} exists already")
    storage.make_folder(spark, path)
    uri = storage.uri(spark, path)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(record.as_py(), 6, mtime=0)
            for batch in batches
            for record in batch["record"]
        )
        if (first := next(members, None)) is None:
            return
        file_system, output_dir = resolve_file_system(uri)
        temp_name = f"_{uuid.uuid4().hex}"
        final_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        with file_system.open_output_stream(
            f"{output_dir}/{temp_name}", None, _BUFFER_BYTES
        ) as stream:
            stream.writelines(chain([first], members))
        file_system.move(f"{output_dir}/{temp_name}", f"{output_dir}/{final_name}")
        yield pa.record_batch({"name": [final_name]})

    ship_package(spark)
    records = records.select(col("record").cast("binary").alias("record")).dropna()
    records.mapInArrow(write_partition, "name string").write.save(
        format="noop", mode="append"
    )
    storage.write_text(spark, f"{path}/_SUCCESS", "")


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a ``metadata`` record from every response, and a ``conversion`` record from every text response.

    The metadata is JSON with the source's WARC and HTTP headers, its declared and computed digests, and the
    page's title, meta tags and links. The conversion is the visible text in UTF-8, one line per block. Both
    reference the response in ``WARC-Refers-To``, carry its URI, date and digests, and reference each other in
    ``WARC-Concurrent-To``. The output columns are the fields of ``DerivedRecord``.

    Other record types are skipped. A null, empty or malformed record produces one row with a ``problem`` and no
    ``record``. A digest mismatch or unreadable body is reported in ``problem``, but records are still derived. An
    empty page has an empty conversion, and pages are never truncated. Duplicate records produce identical rows,
    and other columns are ignored.
    """

    def derive_batch(batch: pa.RecordBatch) -> list[DerivedRecord]:
        return [
            derived
            for record in batch["record"].to_pylist()
            for derived in _derive_from_record(record or b"")
        ]

    schema = ", ".join(
        f"{name} {'binary' if name == 'record' else 'string'}"
        for name in DerivedRecord._fields
    )
    return map_slices(
        records.select(col("record").cast("binary").alias("record")),
        "record",
        derive_batch,
        schema,
    )


def parse_record(record: bytes) -> Message:
    """Parse one WARC record. Raises ``ValueError`` unless it is complete and has an id."""
    message = _parse_message(record)
    length = message.header("Content-Length") or ""
    if not message.first_line.startswith("WARC/") or not message.header(
        "WARC-Record-ID"
    ):
        raise ValueError("not a WARC record")
    if not length.isdecimal() or int(length) > len(message.body):
        raise ValueError("the record is shorter than its Content-Length, or has none")
    return message._replace(body=message.body[: int(length)])


def format_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting null headers and adding ``Content-Length``."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    head = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    return head.encode() + RECORD_END + block + RECORD_END


def digest(content: bytes) -> str:
    """Return the conventional WARC labelled digest: Base32-encoded SHA-1."""
    return f"sha1:{b32encode(hashlib.sha1(content).digest()).decode()}"


def _derive_from_record(record: bytes) -> list[DerivedRecord]:
    try:
        source = parse_record(record)
    except ValueError as error:
        return [DerivedRecord(problem=str(error))]
    if source.header("WARC-Type") != "response":
        return []
    is_http = source.body.startswith(b"HTTP/")
    response = _parse_message(source.body) if is_http else source

    computed_digests = {
        "WARC-Block-Digest": digest(source.body),
        "WARC-Payload-Digest": digest(response.body),
    }
    declared_digests = {
        name: source.header(name) or value for name, value in computed_digests.items()
    }
    problems = [
        f"wrong {name}"
        for name, content in zip(computed_digests, (source.body, response.body))
        if declared_digests[name] != computed_digests[name]
        and _has_digest_mismatch(declared_digests[name], content)
    ]
    try:
        text, page = _read_body(response)
    except (ValueError, zlib.error) as error:
        text, page = None, None
        problems.append(f"unreadable body: {error}")

    metadata = {
        "warc_headers": source.headers,
        "http": (
            {"status_line": response.first_line, "headers": response.headers}
            if is_http
            else None
        ),
        "payload_length": len(response.body),
        "computed_digests": computed_digests,
        "html": page and _extract_page_metadata(page),
        "problems": problems,
    }
    blocks = {
        "metadata": ("application/json", json.dumps(metadata, ensure_ascii=False))
    }
    if text is not None:
        blocks["conversion"] = ("text/plain; charset=utf-8", text)

    source_id, uri, date = map(
        source.header, ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
    )
    ids = {
        record_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{record_type}').urn}>"
        for record_type in blocks
    }
    derived_records = []
    for record_type, (content_type, content) in blocks.items():
        block = content.encode(errors="replace")
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": ids[record_type],
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Refers-To-Block-Digest": declared_digests["WARC-Block-Digest"],
            "WARC-Refers-To-Payload-Digest": declared_digests["WARC-Payload-Digest"],
            "WARC-Concurrent-To": next(
                (ids[other_type] for other_type in ids if other_type != record_type),
                None,
            ),
            "WARC-Truncated": source.header("WARC-Truncated"),
            "WARC-Block-Digest": digest(block),
            "Content-Type": content_type,
        }
        record_fields = (
            record_type,
            ids[record_type],
            headers["WARC-Block-Digest"],
            format_record(headers, block),
        )
        derived_records.append(
            DerivedRecord(
                source_id,
                uri,
                declared_digests["WARC-Payload-Digest"],
                *record_fields,
                "; ".join(problems) or None,
            )
        )
    return derived_records


def _parse_message(content: bytes) -> Message:
    head, *rest = _EMPTY_LINE_PATTERN.split(content, maxsplit=1)
    first_line, *lines = (
        head.decode(errors="backslashreplace").replace("\r", "").split("\n")
    )
    headers: list[tuple[str, str]] = []
    for line in lines:
        if line[:1] in " \t" and headers:
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return Message(first_line, headers, rest[0] if rest else b"")


def _has_digest_mismatch(declared_digest: str, content: bytes) -> bool:
    """Return whether a labelled Base32 or hex digest fails to match ``content``; False for unsupported algorithms."""
    algorithm, _, value = declared_digest.lower().rstrip("=").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    return value not in (actual.hex(), b32encode(actual).decode().lower().rstrip("="))


def _read_body(response: Message) -> tuple[str | None, Page | None]:
    """Return the plain text of a text response, and the parsed page if it is HTML."""
    content_type = (response.header("Content-Type") or "text/html").lower()
    is_html = content_type.startswith(("text/html", "application/xhtml"))
    if not is_html and not content_type.startswith("text/"):
        return None, None
    body = response.body
    if "chunked" in (response.header("Transfer-Encoding") or "").lower():
        body = _decode_chunked_body(body)
    body = _decompress_body(
        body, (response.header("Content-Encoding") or "identity").lower()
    )
    charset_match = _CHARSET_PATTERN.search(content_type.encode()) or (
        is_html and _CHARSET_PATTERN.search(body, 0, 1024)
    )
    try:
        text = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        text = body.decode(errors="replace")
    text = text.removeprefix("\ufeff")
    page = parse_html(text) if is_html else None
    return "\n".join(map(line_text, page.lines)) if page else text, page


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers decode the body but keep the header, so a body with no chunks is returned unchanged.
    """
    chunks, offset = [], 0
    while offset < len(body) and (header := _CHUNK_SIZE_PATTERN.match(body, offset)):
        offset = header.end() + int(header[1], 16)
        chunks.append(body[header.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding == "identity" or not body:
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    content = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
    if decompressor.unconsumed_tail:
        raise ValueError(f"it inflates to more than {MAX_DECOMPRESSED_BYTES} bytes")
    return content


def _extract_page_metadata(page: Page) -> dict:
    links = [
        {"tag": element.tag, "url": url}
        for element in page.elements
        if (url := element.attributes.get(_LINK_ATTRIBUTES.get(element.tag)))
    ]
    meta_tags = [
        element.attributes for element in page.elements if element.tag == "meta"
    ]
    return {"title": page.title, "metas": meta_tags, "links": links}


def _read_records(uri: str) -> Iterator[bytes]:
    file_system, path = resolve_file_system(quote(uri, safe="%/:@"))
    with io.BufferedReader(
        file_system.open_input_stream(path, compression=None), _BUFFER_BYTES
    ) as stream:
        yield from _split_archive(
            gzip.GzipFile(fileobj=stream)
            if stream.peek().startswith(_GZIP_MAGIC)
            else stream
        )


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that a corrupt length cannot allocate more than the file contains."""
    block = bytearray()
    while len(block) < length and (
        chunk := stream.read(min(length - len(block), _BUFFER_BYTES))
    ):
        block += chunk
    return bytes(block)


def _split_archive(stream: BinaryIO) -> Iterator[bytes]:
    head = bytearray()
    try:
        for line in stream:
            if line.strip():
                head += line
            elif head:
                length = int(
                    _parse_message(bytes(head + line)).header("Content-Length") or ""
                )
                block = _read_up_to(stream, length)
                yield bytes(head + line) + block + (
                    RECORD_END if len(block) == length else b""
                )
                head.clear()
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
        yield bytes(head)
    else:
        if head:
            yield bytes(head)
