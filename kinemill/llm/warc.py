"""Archive web pages as WARC files, compressing each record with a shared Zstandard dictionary.

Small records compress poorly in isolation because each repeats the same headers and markup. A
dictionary trained on a sample of records stores that shared content once per file.

I/O goes through Spark's built-in writer and reader, so any file system works and failed tasks leave
no partial files. The text writer ends each row with a newline, which a skippable frame absorbs.

Input pages must have `page_id`, `url` and `html` columns. Edge cases:

- Null HTML is stored as an empty payload. A null id or URL is omitted and reads back as null.
  Control characters and spaces in URLs are percent-encoded. Long pages are not truncated.
- Duplicate payloads are stored under the largest id (nulls sort first), with ties broken by the
  largest URL. Duplicate rows produce identical records.
- Empty input produces no records, and extra columns never cause name collisions.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, cycle, islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinemill.llm import warc_format
from kinemill.llm.fitting import sample_rows
from kinemill.operators.joins import Lookup
from kinemill.sources.storage import replace_file_suffix

_SUFFIX = ".warc.zst"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_MIN_TRAINING_RECORDS = 32
_ROWS_PER_FILE = 32
_RECORDS_PER_BATCH = 512
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to long,"
    " refers_to_record string, payload_bytes long, payload_digest string, payload binary,"
    " archive string, offset long, length long"
)


@dataclass(frozen=True)
class ArchiveSettings:
    """WARC writer settings. Pages have no capture timestamp, so all records use `captured_at`."""

    captured_at: str = "1970-01-01T00:00:00Z"
    # Duplicate payloads smaller than this are stored in full rather than as revisit records.
    min_revisit_bytes: int = 0
    file_bytes: int = 2**25
    level: int = 3
    dictionary_bytes: int = 2**16
    # Dictionary training limits: maximum number of records and maximum bytes per payload.
    training_records: int = 1024
    training_payload_bytes: int = 2**14


def write_archives(
    pages: DataFrame, archive_dir: str, settings: ArchiveSettings = ArchiveSettings()
) -> None:
    """Write one response or revisit record per page to a new directory."""
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        "page_id", F.make_valid_utf8("url").alias("url"), html.alias("payload")
    )
    dictionary = _build_dictionary(pages, settings)

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress_record = zstandard.ZstdCompressor(
            settings.level,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
        ).compress
        records = (
            _build_page_record(settings, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        rows = _coalesce_chunks(
            map(compress_record, records), settings.file_bytes // _ROWS_PER_FILE
        )
        for index, row in enumerate(rows):
            file_header = (
                b""
                if index % _ROWS_PER_FILE
                else warc_format.build_dictionary_frame(dictionary)
            )
            yield pa.record_batch(
                {"value": [file_header + row + warc_format.SKIP_NEXT_BYTE]}
            )

    compressed = _with_revisit_targets(pages, settings.min_revisit_bytes).mapInArrow(
        compress_batches, "value binary"
    )
    writer = compressed.select(F.col("value").cast("string")).write
    writer.options(maxRecordsPerFile=_ROWS_PER_FILE, compression="none").text(
        archive_dir
    )
    replace_file_suffix(pages.sparkSession, archive_dir, ".txt", _SUFFIX)


def read_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all response and revisit records, each with its `archive`, `offset` and `length`.

    Response payloads are validated against their digests. Revisit records carry only the size and
    digest of the original payload; use `restore_pages` to resolve the payload itself.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                frames = warc_format.iter_frames(memoryview(content.as_buffer()))
                records = filter(None, (_frame_to_row(path, frame) for frame in frames))
                for chunk in batched(records, _RECORDS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(list(chunk), schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(archive_dir)
    )
    return files.select("path", "content").mapInArrow(parse_archives, _RECORD_SCHEMA)


def restore_pages(records: DataFrame) -> DataFrame:
    """Reconstruct `page_id`, `url` and `html` for each record returned by `read_archives`."""
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    revisits = revisits.selectExpr("page_id", "url", "refers_to_record AS record_id")
    referenced_ids = Lookup(revisits.select("record_id").distinct(), ["record_id"])
    payloads = referenced_ids.join(
        responses.select("record_id", "payload"), "left_semi"
    ).distinct()
    columns = ["page_id", "url", "CAST(payload AS string) AS html"]
    restored = Lookup(payloads, ["record_id"]).join(revisits, "left")
    return responses.selectExpr(*columns).union(restored.selectExpr(*columns))


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an `original` column with each page's revisit target, or null if it has none."""
    # Deduplicate on SHA-256 because SHA-1, used in the record headers, has known collisions.
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    page_key = F.struct("page_id", "url")
    originals = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max(page_key).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    original = F.when(F.col("original") != page_key, F.col("original")).alias(
        "original"
    )
    pages = Lookup(originals.drop("copies"), ["content"]).join(pages, "left")
    return pages.select("page_id", "url", "payload", original)


def _build_dictionary(pages: DataFrame, settings: ArchiveSettings) -> bytes:
    payload_prefix = F.substring("payload", 1, settings.training_payload_bytes).alias(
        "payload"
    )
    sampling_key = F.xxhash64("page_id", "url")
    sample = sample_rows(
        pages, sampling_key, settings.training_records, "page_id", "url", payload_prefix
    )
    records = [_build_page_record(settings, **page) for page in sample.to_pylist()] + [
        _build_page_record(settings)
    ]
    # Dictionary training fails with too few samples, so repeat the records to reach the minimum.
    records = list(islice(cycle(records), max(len(records), _MIN_TRAINING_RECORDS)))
    dictionary = zstandard.train_dictionary(
        settings.dictionary_bytes, records, k=512, d=8, level=settings.level
    )
    return dictionary.as_bytes()


def _build_page_record(
    settings: ArchiveSettings,
    page_id: int | None = None,
    url: str | None = None,
    payload: bytes = b"",
    original: dict | None = None,
) -> bytes:
    digest = warc_format.sha1_digest(payload)
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(digest, page_id, url),
        "WARC-Date": settings.captured_at,
        "WARC-Target-URI": _escape_url(url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(digest, **original),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": settings.captured_at,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    response = warc_format.build_message(
        "HTTP/1.1 200 OK", http_headers, b"" if original else payload
    )
    return warc_format.build_record(warc_headers, response)


def _record_id(digest: str, page_id: int | None, url: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest} {page_id} {url}').urn}>"


def _escape_url(url: str | None) -> str | None:
    return url and _UNSAFE_IN_URL.sub(lambda match: f"%{ord(match[0]):02X}", url)


def _coalesce_chunks(chunks: Iterable[bytes], min_bytes: int) -> Iterator[bytes]:
    """Concatenate chunks into blocks of at least `min_bytes`. The last block may be smaller."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if len(buffer) >= min_bytes:
            yield bytes(buffer)
            buffer.clear()
    if buffer:
        yield bytes(buffer)


def _frame_to_row(path: str, frame: warc_format.Frame) -> dict | None:
    warc_headers, block = warc_format.parse_record(frame.content)
    record_type = warc_headers["warc-type"]
    digest = warc_headers.get("warc-payload-digest")
    if record_type not in ("response", "revisit"):
        return None
    http_headers, payload = warc_format.parse_message(block)
    size = _number(http_headers.get("content-length"))
    if record_type == "response":
        actual_digest = warc_format.sha1_digest(payload)
        if digest not in (None, actual_digest):
            raise ValueError(
                f"The payload at byte {frame.offset} of {path} has another digest"
            )
        size, digest = len(payload), actual_digest
    return {
        "page_id": _number(warc_headers.get("page-id")),
        "url": warc_headers.get("warc-target-uri"),
        "record_type": record_type,
        "record_id": warc_headers["warc-record-id"],
        "refers_to": _number(warc_headers.get("refers-to-page-id")),
        "refers_to_record": warc_headers.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "payload": payload if record_type == "response" else None,
        "archive": path,
        "offset": frame.offset,
        "length": frame.length,
    }


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)
