"""A two-level capture index: sorted lines in compressed blocks, plus a sparse index of those blocks.

Keys start with the reversed host, so the captures of a URL, path, host or domain form a contiguous key range. A lookup
binary-searches the block index, then reads and decompresses only the blocks in its range. The index is written in
parallel as range-partitioned shards, each with its own block index, so neither level has to fit on one machine.

    <folder>/<shard>.cdxj.gz    lines of "key time json", one gzip member per block
    <folder>/<shard>.idx        per block: first key, last key, offset and length
    <folder>/shards/            per shard: first and last key. Written last; files not listed here are ignored
"""

import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    substring_index,
    trim,
    when,
)

from gatetally.functions.columns import ColumnOrName
from gatetally.llm.rows import map_rows
from gatetally.llm.warc_records import compress, decompress
from gatetally.storage.task_files import TaskFileIO, repartition_files

LINES_PER_BLOCK = 1024
# Sorts after any character of a key.
KEY_END = "\U0010ffff"

_URL_PATTERN = r"(?s)^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"


def url_key(url: ColumnOrName) -> Column:
    """Build the canonical index key for a URL, treating null as an empty URL.

    For example, ``https://www.Example.com/a?c=2&b=1#top`` becomes ``com,example)/a?b=1&c=2``. Case, scheme, user info,
    ``www``, default ports, query parameter order and the fragment are ignored.
    """
    normalized_url = regexp_replace(
        lower(trim(coalesce(url, lit("")))), rf"[\x00-\x20{KEY_END}]", "%20"
    )
    host, port, path, query = (
        regexp_extract(normalized_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    labels = reverse(split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\."))
    return concat_ws(
        "",
        array_join(labels, ","),
        when(~port.isin(":80", ":443"), port),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(
            query != "",
            concat(lit("?"), array_join(sort_array(split(query, "&")), "&")),
        ),
    )


def key_ranges(urls: DataFrame, match: str) -> DataFrame:
    """Return the inclusive ``low`` and ``high`` keys for an exact, prefix, host or domain match on each ``url``."""
    key = col("key")
    host = substring_index("key", ")", 1)
    bounds = {
        "exact": (key, key),
        "prefix": (key, concat(key, lit(KEY_END))),
        "host": (concat(host, lit(")")), concat(host, lit(f"){KEY_END}"))),
        "domain": (concat(host, lit(")")), concat(host, lit(f",{KEY_END}"))),
    }
    if match not in bounds:
        raise ValueError(f"match must be one of {', '.join(bounds)}")
    return (
        urls.select(url_key("url").alias("key"))
        .select(*bounds[match])
        .toDF("low", "high")
    )


def write_index(
    lines: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Sort the ``line`` column and write it as a sharded index.

    A line's key is the text before its first space. A frequent key can span multiple blocks and shards.
    """

    def write_shard(rows: Iterator[tuple[str]]) -> Iterator[tuple]:
        if (first_row := next(rows, None)) is None:
            return
        file_io = TaskFileIO()
        shard = uuid.uuid4().hex
        entries = []
        offset = 0
        with file_io.create(f"{folder}/{shard}.cdxj.gz") as target:
            for block in batched(
                (line for (line,) in chain([first_row], rows)), lines_per_block
            ):
                length = target.write(
                    compress("".join(f"{line}\n" for line in block).encode())
                )
                entries.append(
                    (_extract_key(block[0]), _extract_key(block[-1]), offset, length)
                )
                offset += length
        file_io.write(
            f"{folder}/{shard}.idx",
            "".join(" ".join(map(str, entry)) + "\n" for entry in entries).encode(),
        )
        yield entries[0][0], entries[-1][1], shard

    schema = {"first_key": pa.string(), "last_key": pa.string(), "shard": pa.string()}
    map_rows(lines.select("line").orderBy("line"), write_shard, schema).write.parquet(
        f"{folder}/shards"
    )


def read_index(ranges: DataFrame, folder: str) -> DataFrame:
    """Return each ``line`` whose key is between a row's ``low`` and ``high``, once per distinct matching range.

    Blocks are located and read in separate stages so that even a single large range is read in parallel.
    """
    # Safe to collect: one small row per task that wrote the index.
    shards = sorted(
        map(tuple, ranges.sparkSession.read.parquet(f"{folder}/shards").collect())
    )

    def find_blocks(requests: Iterable[tuple[str, str]]) -> Iterator[tuple]:
        file_io = TaskFileIO()

        @lru_cache(maxsize=4)
        def load_block_index(shard: str) -> list[list[str]]:
            return [
                line.split(" ")
                for line in _split_lines(file_io.read(f"{folder}/{shard}.idx"))
            ]

        for low, high in requests:
            for _, _, shard in _find_overlapping_entries(shards, low, high):
                for _, _, offset, length in _find_overlapping_entries(
                    load_block_index(shard), low, high
                ):
                    yield shard, int(offset), int(length), low, high

    def read_blocks(requests: Iterable[tuple]) -> Iterator[tuple[str]]:
        file_io = TaskFileIO()

        @lru_cache(maxsize=1)
        def load_block(
            shard: str, offset: int, length: int
        ) -> tuple[list[str], list[str]]:
            with file_io.open(f"{folder}/{shard}.cdxj.gz") as source:
                lines = _split_lines(decompress(source.read_at(length, offset)))
            return [_extract_key(line) for line in lines], lines

        for *block_location, low, high in requests:
            keys, lines = load_block(*block_location)
            yield from zip(lines[bisect_left(keys, low) : bisect_right(keys, high)])

    schema = {
        "shard": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "low": pa.string(),
        "high": pa.string(),
    }
    blocks = map_rows(
        ranges.select("low", "high").distinct().orderBy("low"), find_blocks, schema
    )
    blocks = repartition_files(blocks, ["shard", "offset"]).sortWithinPartitions(
        "shard", "offset"
    )
    return map_rows(blocks, read_blocks, {"line": pa.string()})


def _extract_key(line: str) -> str:
    return line.partition(" ")[0]


def _split_lines(content: bytes) -> list[str]:
    return content.decode().split("\n")[:-1]


def _find_overlapping_entries(entries: list, low: str, high: str) -> list:
    """Binary-search sorted ``(first_key, last_key, ...)`` entries for those that overlap ``[low, high]``."""
    return entries[
        bisect_left(entries, low, key=itemgetter(1)) : bisect_right(
            entries, high, key=itemgetter(0)
        )
    ]
