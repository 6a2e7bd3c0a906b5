"""Read and write web pages as WARC archives, with payload deduplication and a URL index for random access.

    <folder>/archives/<name>.warc.gz
    <folder>/index/                     see :mod:`gatetally.llm.capture_index`

Tasks write uniquely named files, and readers only see files referenced by the index. A retried task therefore leaves
at worst an orphaned file, and the archive becomes visible atomically once the index is complete.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    sha2,
    split,
    struct,
    to_json,
)

from gatetally.llm.capture_index import (
    KEY_END,
    LINES_PER_BLOCK,
    key_ranges,
    read_index,
    url_key,
    write_index,
)
from gatetally.llm.columns import utf8
from gatetally.llm.rows import map_rows
from gatetally.llm.warc_records import (
    REVISIT,
    Capture,
    Record,
    compress,
    decode_record,
    decompress,
    encode_record,
)
from gatetally.operators.joins import null_safe_join
from gatetally.storage import files
from gatetally.storage.scratch import materialize, scratch_scope
from gatetally.storage.task_files import TaskFileIO, repartition_files

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 2**30
# Records in the same byte range of this size are read sequentially by one task.
_READ_SPAN_BYTES = 2**18
_LOCATION_TYPE = "struct<archive: string, offset: long, length: long>"
_INDEX_ENTRY_SCHEMA = f"page_id long, url string, sha256 string, place {_LOCATION_TYPE}, original {_LOCATION_TYPE}"


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    lines_per_block: int = LINES_PER_BLOCK,
) -> None:
    """Write and index one WARC record per ``(page_id, url, html)`` row, with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page ID gets the response record and the
    rest get revisit records. Null HTML becomes an empty payload, and a null URL is indexed as empty. Pages with a null
    ID are always responses and are never referenced by a revisit. Duplicate rows produce separate, identical records.
    Extra columns are ignored, and empty input gives an empty archive. Records are dated ``captured_at`` (default: now).

    Raises:
        FileExistsError: if the folder already contains an archive.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/index/shards"):
        raise FileExistsError(f"{folder} already holds an archive")
    timestamp = (captured_at or datetime.now()).astimezone(UTC)
    url = make_valid_utf8("url").alias("url")
    payload = utf8("html").alias("payload")
    pages = pages.select(col("page_id").cast("long"), url, payload).withColumn(
        "sha256", sha2("payload", 256)
    )

    with scratch_scope(spark):
        pages_with_originals = pages.join(
            _find_revisits(pages, min_revisit_bytes), ["page_id", "sha256"], "left"
        )
        write_partition = partial(
            _write_records,
            folder=folder,
            date=f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
            archive_bytes=archive_bytes,
        )
        output_types = {
            "page_id": pa.int64(),
            "url": pa.string(),
            "sha256": pa.string(),
            "refers_to": pa.int64(),
        }
        output_types |= {
            "archive": pa.string(),
            "offset": pa.int64(),
            "length": pa.int64(),
        }
        record_metadata = map_rows(
            pages_with_originals.select(
                "page_id", "url", "sha256", "payload", "original.*"
            ),
            write_partition,
            output_types,
        )
        captures = materialize(record_metadata, "captures").withColumn(
            "place", struct("archive", "offset", "length")
        )

        entry = to_json(struct("page_id", "url", "sha256", "place", "original"))
        line = concat_ws(" ", url_key("url"), lit(f"{timestamp:%Y%m%d%H%M%S}"), entry)
        index_lines = materialize(
            _with_original_locations(captures).select(line.alias("line")), "index-lines"
        )
        write_index(index_lines, f"{folder}/index", lines_per_block)


def find_captures(urls: DataFrame, folder: str, match: str = "exact") -> DataFrame:
    """Look up index entries for the ``url`` column by ``exact``, ``prefix``, ``host`` or ``domain`` match.

    Lookups are deduplicated by URL key. Unmatched URLs return no rows.
    """
    return _entries(key_ranges(urls, match), folder)


def list_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Return all index entries: ``page_id``, ``url``, ``sha256``, ``place`` (location) and a revisit's ``original``."""
    return _entries(
        spark.range(1).select(lit("").alias("low"), lit(KEY_END).alias("high")), folder
    )


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for the given index entries using range reads.

    Returns:
        ``page_id``, ``url``, ``record_type``, ``refers_to`` (for a revisit, the original page's ID) and the full
        ``payload``, which revisits resolve from the original record.
    """
    folder = files.qualify_path(captures.sparkSession, folder)
    requests = captures.selectExpr(
        "url", "place.*", "original", f"place.offset div {_READ_SPAN_BYTES} AS span"
    )
    requests = (
        repartition_files(requests, ["archive", "span"])
        .sortWithinPartitions("archive", "offset")
        .drop("span")
    )
    output_types = {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
    }
    return map_rows(
        requests,
        partial(_read_records, folder=folder),
        output_types | {"payload": pa.binary()},
    )


def _entries(ranges: DataFrame, folder: str) -> DataFrame:
    index_lines = read_index(
        ranges, f"{files.qualify_path(ranges.sparkSession, folder)}/index"
    )
    return index_lines.select(
        from_json(get(split("line", " ", 3), 2), _INDEX_ENTRY_SCHEMA).alias("entry")
    ).select("entry.*")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map duplicate pages to their ``original``. Only digests are shuffled; materialized size sets the join strategy."""
    eligible_pages = pages.filter(
        (F.length("payload") >= min_bytes) & isnotnull("page_id")
    )
    digests = materialize(eligible_pages.drop("payload"), "payload-digests")
    first_page = F.min(
        struct(col("page_id").alias("refers_to"), col("url").alias("refers_to_url"))
    )
    originals = digests.groupBy("sha256").agg(
        first_page.alias("original"), F.max("page_id").alias("last_page")
    )
    duplicates = null_safe_join(
        digests, originals.filter("last_page > original.refers_to"), ["sha256"]
    )
    revisits = duplicates.filter("page_id > original.refers_to").select(
        "page_id", "sha256", "original"
    )
    return materialize(revisits.distinct(), "revisits")


def _with_original_locations(captures: DataFrame) -> DataFrame:
    """Add the original record's location to each revisit to avoid a second index lookup on read."""
    responses = captures.filter(isnull("refers_to"))
    revisits = captures.filter(isnotnull("refers_to"))
    originals = (
        responses.groupBy("page_id", "sha256")
        .agg(F.min("place"))
        .toDF("refers_to", "sha256", "original")
    )
    return null_safe_join(revisits, originals, ["refers_to", "sha256"]).unionByName(
        responses, allowMissingColumns=True
    )


def _make_capture(page_id: int | None, url: str | None, sha256: str) -> Capture:
    return Capture(
        uuid.uuid5(uuid.NAMESPACE_URL, f"{url} {page_id} {sha256}").urn, page_id, url
    )


def _write_records(
    pages: Iterator[tuple], folder: str, date: str, archive_bytes: int
) -> Iterator[tuple]:
    file_io, page = TaskFileIO(), next(pages, None)
    while page:
        archive, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with file_io.create(f"{folder}/archives/{archive}") as output_file:
            while page and offset < archive_bytes:
                page_id, url, sha256, payload, refers_to, refers_to_url = page
                original = (
                    None
                    if refers_to is None
                    else _make_capture(refers_to, refers_to_url, sha256)
                )
                record = encode_record(
                    _make_capture(page_id, url, sha256), date, payload, sha256, original
                )
                length = output_file.write(compress(record))
                yield page_id, url, sha256, refers_to, archive, offset, length
                offset, page = offset + length, next(pages, None)


def _read_records(requests: Iterable[tuple], folder: str) -> Iterator[tuple]:
    file_io = TaskFileIO()
    # File handles are closed on cache eviction.
    open_archive = lru_cache(maxsize=16)(
        lambda archive: file_io.open(f"{folder}/archives/{archive}")
    )

    def read_record(archive: str, offset: int, length: int) -> Record:
        return decode_record(decompress(open_archive(archive).read_at(length, offset)))

    read_original = lru_cache(maxsize=8)(read_record)
    for url, archive, offset, length, original in requests:
        record = read_record(archive, offset, length)
        payload = (
            read_original(**original).payload
            if record.record_type == REVISIT
            else record.payload
        )
        yield record.page_id, url, record.record_type, record.refers_to, payload
