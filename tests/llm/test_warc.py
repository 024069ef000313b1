"""Test lossless WARC round trips and the archive file layout. All pages are synthetic."""

import base64
import hashlib
import io
import struct
from pathlib import Path
from urllib.parse import urlparse

import pytest
import zstandard

from kinemill.llm import jobs, warc, warc_format
from kinemill.llm.warc import ArchiveSettings
from kinemill.operators.joins import BROADCAST_BYTES_SETTING
from tests.comparing import assert_same_rows, to_records
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
    table,
    write_tables,
)

WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
PAGES = [
    {"page_id": i, "url": f"http://example.org/é/{i}", "html": html}
    for i, html in enumerate(
        [
            *EDGE_CASE_TEXTS,
            WARC_LIKE_PAYLOAD,
            generate_text(450_000, 0),
            "one",
            *[generate_text(50, 1)] * 9,
        ]
    )
]
PAGES += [PAGES[3], PAGES[-1], {"page_id": 99, "url": None, "html": WARC_LIKE_PAYLOAD}]
PAGES += [{"page_id": None, "url": "", "html": "one"}]


def expected_warc_records(pages):
    payloads = [(page["html"] or "").encode() for page in pages]
    canonical_ids = dict(
        sorted((body, page["page_id"] or 0) for body, page in zip(payloads, pages))
    )
    return [
        {
            "page_id": page["page_id"],
            "payload_bytes": len(body),
            "payload_digest": base64.b32encode(hashlib.sha1(body).digest()).decode(),
            "record_type": (
                "response" if canonical_ids[body] == page["page_id"] else "revisit"
            ),
            "refers_to": (
                None if canonical_ids[body] == page["page_id"] else canonical_ids[body]
            ),
        }
        for body, page in zip(payloads, pages)
    ]


@pytest.fixture(scope="module")
def archives(spark, supplied, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    pages = spark.read.parquet(f"{supplied}/pages.parquet")
    warc.write_archives(pages, str(archive_dir), ArchiveSettings(file_bytes=2**16))
    return archive_dir


def read_embedded_dictionary(data):
    magic, size = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    assert dictionary.dict_id() != 0
    return dictionary


def test_duplicate_payloads_refer_to_max_page_id_and_all_pages_round_trip(
    spark, tmp_path
):
    archive_dir = str(tmp_path / "archives")
    records_df = jobs.archived_pages(
        spark, write_tables(tmp_path, pages=PAGES), archive_dir
    )
    assert_same_rows(records_df.drop("stored_bytes"), expected_warc_records(PAGES))
    restored_df = warc.restore_pages(warc.read_archives(spark, archive_dir))
    assert_same_rows(
        restored_df, [page | {"html": page["html"] or ""} for page in PAGES]
    )


def test_small_payloads_are_not_deduplicated_and_header_urls_are_escaped(
    spark, configure, tmp_path
):
    configure(BROADCAST_BYTES_SETTING, 0)
    rows = [
        {"page_id": i, "url": "a b\r\nc", "html": "x" * (3 + i // 2)} for i in range(4)
    ]
    archive_dir = str(tmp_path / "archives")
    settings = ArchiveSettings(min_revisit_bytes=4)
    warc.write_archives(table(spark, "pages", rows), archive_dir, settings)
    result_df = (
        warc.read_archives(spark, archive_dir)
        .orderBy("page_id")
        .select("refers_to", "url")
    )
    assert result_df.collect() == [
        (refers_to, "a%20b%0D%0Ac") for refers_to in (None, None, 3, None)
    ]


def test_each_file_starts_with_dictionary_and_decompresses_to_plain_warc(
    archives, supplied
):
    files = list(archives.glob("*.warc.zst"))
    response_count = 0
    assert len(files) > 2
    for data in map(Path.read_bytes, files):
        decompressor = zstandard.ZstdDecompressor(read_embedded_dictionary(data))
        decompressed = decompressor.stream_reader(
            io.BytesIO(data), read_across_frames=True
        ).read()
        assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.endswith(
            b"\r\n\r\n"
        )
        response_count += decompressed.count(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert response_count == len(read_table_rows(supplied, "pages"))


def test_records_support_random_access_and_dictionary_improves_compression(
    spark, archives, supplied
):
    html_by_page_id = {
        page["page_id"]: page["html"] for page in read_table_rows(supplied, "pages")
    }
    rows = to_records(warc.read_archives(spark, str(archives)))
    size_without_dictionary = 0
    for row in rows:
        data = Path(urlparse(row["archive"]).path).read_bytes()
        frame = data[row["offset"] : row["offset"] + row["length"]]
        record = zstandard.ZstdDecompressor(read_embedded_dictionary(data)).decompress(
            frame
        )
        assert record.endswith(
            html_by_page_id.pop(row["page_id"]).encode() + b"\r\n\r\n"
        )
        size_without_dictionary += len(zstandard.compress(record))
    assert not html_by_page_id
    assert sum(row["length"] for row in rows) < 0.8 * size_without_dictionary


def test_truncated_or_corrupt_archive_raises(archives):
    data = next(archives.glob("*.warc.zst")).read_bytes()
    with pytest.raises(ValueError, match="ends inside a frame"):
        list(warc_format.iter_frames(data[:-40]))
    with pytest.raises(zstandard.ZstdError):
        list(warc_format.iter_frames(data[:-40] + bytes([data[-40] ^ 1]) + data[-39:]))
