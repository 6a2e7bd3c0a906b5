"""Tests for WARC archive round trips and index lookups. All pages and URLs are synthetic."""

import gzip
import re
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from gatetally.llm.capture_index import url_key
from gatetally.llm.warc import (
    list_captures,
    find_captures,
    read_captures,
    write_archive,
)
from gatetally.llm.warc_records import Capture, decode_record, encode_record
from tests.llm.support import table, with_clashing_columns
from tests.support.compare import assert_rows_equal
from tests.support.session import settings

LARGE, SMALL = "é" * 50, "é" * 49 + "x"
FORGED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
HOSTS = [
    "example.com",
    "blog.example.com",
    "example.com:8080",
    "example-shop.com",
    "example.org",
]

# Each entry is (page, id of the original page if this one is a revisit).
PAGES = [
    *[
        ((100 + n, f"https://{HOSTS[n % 5]}/{'ab'[n % 2]}/{n}", f"page {n}"), None)
        for n in range(100)
    ],
    *[((200 + n, "http://crowded.example.net/", LARGE), 7) for n in range(60)],
    *[
        ((7, "http://first.example.net/", LARGE), None),
        ((8, None, LARGE), 7),
        ((9, "", SMALL), None),
    ]
    * 2,
    ((10, "http://odd.example.net/ü a\r\nWARC-Type: x", SMALL), None),
    ((None, "http://no-id.example.net/", LARGE), None),
    ((11, "not a url", None), None),
    ((12, "http://[::1]:80/", FORGED_WARC_RECORD), None),
    ((13, "http://long.example.net/", "<p>long</p>" * 300_000), None),
]


def make_pages_df(spark, rows):
    return with_clashing_columns(
        table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    )


def make_urls_df(spark, *urls):
    return table(spark, zip(urls), url=pa.string())


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc")
    pages_df = make_pages_df(spark, [page for page, _ in PAGES])
    captured_at = datetime(2024, 3, 5, tzinfo=UTC)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_archive(
            pages_df,
            str(archive_dir),
            captured_at,
            archive_bytes=9000,
            lines_per_block=4,
        )
    return archive_dir


def test_pages_round_trip_via_lookup_and_scan(spark, archive):
    expected = [
        (
            page_id,
            url,
            "revisit" if original_id else "response",
            original_id,
            (html or "").encode(),
        )
        for (page_id, url, html), original_id in PAGES
    ]
    urls_df = make_urls_df(
        spark, "http://unknown.example.net/", *[row[1] for row in expected]
    )
    for captures_df in (
        find_captures(urls_df, str(archive)),
        list_captures(spark, str(archive)),
    ):
        assert_rows_equal(read_captures(captures_df, str(archive)), expected)


@pytest.mark.parametrize(
    ("match", "url", "numbers"),
    [
        ("exact", "HTTP://www.example.com:80/a/10#top", [10]),
        ("prefix", "example.com/a/", range(0, 100, 10)),
        ("host", "http://example.com/ignored", range(0, 100, 5)),
        ("domain", "example.com", [n for n in range(100) if n % 5 < 2]),
    ],
)
def test_lookup_by_match_type(spark, archive, match, url, numbers):
    captures_df = find_captures(make_urls_df(spark, url), str(archive), match)
    assert_rows_equal(captures_df.select("page_id"), [(100 + n,) for n in numbers])


def test_files_conform_to_warc_and_cdxj_formats(archive):
    files = list((archive / "archives").iterdir())
    buffer = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    record_types = []
    while buffer:
        header_block, _, buffer = buffer.partition(b"\r\n\r\n")
        headers = dict(
            re.findall(r"\r\n([\w-]+): ([^\r]*)", header_block.decode("ascii"))
        )
        assert (
            header_block.startswith(b"WARC/1.1\r\n")
            and headers["WARC-Date"] == "2024-03-05T00:00:00Z"
        )
        assert buffer.startswith(b"HTTP/1.1 200") and buffer[
            int(headers["Content-Length"]) :
        ].startswith(b"\r\n\r\n")
        buffer = buffer[int(headers["Content-Length"]) + 4 :]
        record_types.append(headers["WARC-Type"])
    assert len(files) > 2 and (len(record_types), record_types.count("revisit")) == (
        len(PAGES),
        62,
    )

    shards = [
        gzip.decompress(file.read_bytes()).splitlines()
        for file in (archive / "index").glob("*.cdxj.gz")
    ]
    assert len(shards) > 2 and all(lines == sorted(lines) for lines in shards)
    assert sum(any(b"crowded" in line for line in lines) for lines in shards) > 1


def test_lookup_reads_only_matching_index_block(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(n, f"example.com/{n:02}", "x") for n in range(40)]
    )
    write_archive(pages_df, str(tmp_path), lines_per_block=4)
    # Zero out all other blocks so that reading any of them would fail.
    for index_path in (tmp_path / "index").glob("*.idx"):
        with index_path.with_suffix(".cdxj.gz").open("r+b") as shard_file:
            for first_key, last_key, offset, length in map(
                str.split, index_path.read_text().splitlines()
            ):
                if not first_key <= "com,example)/21" <= last_key:
                    shard_file.seek(int(offset))
                    shard_file.write(bytes(int(length)))
    assert_rows_equal(
        find_captures(make_urls_df(spark, "example.com/21"), str(tmp_path)).select(
            "page_id"
        ),
        [(21,)],
    )


def test_url_key_canonicalizes_urls(spark):
    keys = {
        "https://user@WWW2.Example.co.uk:443/A?z=1&b=2#c": "uk,co,example)/a?b=2&z=1",
        " http://example.com.:8080 ": "com,example:8080)/",
        "example.com/a b": "com,example)/a%20b",
        None: ")/",
    }
    assert_rows_equal(
        make_urls_df(spark, *keys).select("url", url_key("url")), list(keys.items())
    )


def test_empty_archive_reads_as_empty_and_is_not_overwritten(spark, tmp_path):
    write_archive(make_pages_df(spark, []), str(tmp_path))
    assert read_captures(
        find_captures(make_urls_df(spark, "example.com"), str(tmp_path)), str(tmp_path)
    ).isEmpty()
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark, []), str(tmp_path))


def test_truncated_record_is_rejected():
    record = encode_record(
        Capture("urn:uuid:1", 1, "http://example.com/"),
        "2024-03-05T00:00:00Z",
        b"body",
        "00",
        None,
    )
    assert decode_record(record).payload == b"body"
    with pytest.raises(ValueError, match="whole"):
        decode_record(record[:-1])
