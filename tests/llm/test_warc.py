"""Test lossless WARC round trips and the on-disk format that external readers see."""

import io
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from casework.llm.warc import to_arrow_uri, read_warc, resolve_revisits, write_warc
from casework.llm.warc_format import CorruptArchiveError, decode_record, read_frames
from tests.compare import sorted_rows
from tests.llm.made_up import make_prose, table

PAGES_DDL = "page_id long, url string, html string"
NOON = datetime(2026, 1, 2, 12, tzinfo=UTC)

# Synthetic pages, some of which mimic WARC syntax.
HTML = {
    **dict.fromkeys([1, 5, 3], "é" * 500),
    **dict.fromkeys([6, 7], "x" * 999),
    8: None,
    9: "",
    10: "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
    11: make_prose("long", 500_000),
    **{
        n: f"<html><body><p>{make_prose(n, 30)}</p></body></html>"
        for n in range(20, 320)
    },
}
URLS = {1: None, 3: "", 5: "http://a.example/ä b\r\nWARC-Type: revisit"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archives") / "with space")
    rows = [
        (n, URLS.get(n, f"http://a.example/{n}?q=%20"), html)
        for n, html in HTML.items()
    ]
    pages = table(
        spark, PAGES_DDL, [*rows, rows[0], (None, "http://a.example/", "no id")]
    )
    assert write_warc(pages, path, NOON) == len(HTML)
    return path


def test_round_trip_preserves_all_payloads(spark, folder):
    records = read_warc(spark, folder)
    resolved = resolve_revisits(records, "payload").select(
        "page_id", "payload", "response_page_id"
    )
    response_page_ids = {1: 5, 3: 5}
    expected = [
        (n, (html or "").encode(), response_page_ids.get(n)) for n, html in HTML.items()
    ]
    assert sorted_rows(resolved) == sorted(expected)
    stored = {row.page_id: row for row in records.filter("page_id < 7").collect()}
    assert stored[1].payload is None and stored[1].url == stored[1].record_id
    assert (
        stored[3].refers_to_url
        == "http://a.example/%C3%A4%20b%0D%0AWARC-Type:%20revisit"
    )
    assert stored[6].url == "http://a.example/6?q=%20"


def test_archive_has_zstd_dictionary_then_one_frame_per_record(folder):
    record_count = 0
    bytes_with_dict = 0
    bytes_without_dict = 0
    for path in Path(folder).glob("*.warc.zst"):
        content = path.read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        remaining = content[8 + size :]
        while remaining:
            assert (
                zstandard.get_frame_parameters(remaining).dict_id
                == dictionary.dict_id()
                != 0
            )
            decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
            record = decompressor.decompress(remaining)
            assert (
                record.startswith(b"WARC/1.1\r\n")
                and b"Date: 2026-01-02T12:00:00Z" in record
            )
            if decode_record(record).page_id >= 20:
                bytes_with_dict += len(remaining) - len(decompressor.unused_data)
                bytes_without_dict += len(zstandard.compress(record, 6))
            record_count = record_count + 1
            remaining = decompressor.unused_data
    assert record_count == len(HTML) and bytes_with_dict < 0.6 * bytes_without_dict


def test_detects_corrupt_archives_and_records(folder):
    content = next(Path(folder).glob("*.warc.zst")).read_bytes()
    for corrupted in (content[:-3], content[1:], b""):
        with pytest.raises(CorruptArchiveError):
            list(read_frames(io.BytesIO(corrupted)))
    record = next(
        frame for frame in read_frames(io.BytesIO(content)) if b"<body>" in frame
    )
    for corrupted in (
        record.replace(b"<body>", b"<BODY>"),
        record.replace(b"<body>", b""),
    ):
        with pytest.raises(CorruptArchiveError):
            decode_record(corrupted)


def test_accepts_empty_input_and_rejects_existing_or_incomplete_output(
    spark, output_dir, tmp_path
):
    assert write_warc(table(spark, PAGES_DDL, []), output_dir, NOON) == 0
    assert read_warc(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(table(spark, PAGES_DDL, []), output_dir, NOON)
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))


def test_converts_hadoop_paths_to_arrow_uris():
    # The bucket and host are placeholders.
    assert (
        to_arrow_uri("s3a://example/web crawl/100%")
        == "s3://example/web%20crawl/100%25"
    )
    assert (
        to_arrow_uri("hdfs://example:8020/s3a:/pages")
        == "hdfs://example:8020/s3a:/pages"
    )
