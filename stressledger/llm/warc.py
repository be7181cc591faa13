"""Streaming reads and writes of web archives (`.warc.zst`) on the executors.

I/O goes through PyArrow filesystems, so the archive directory must be accessible to PyArrow.
"""

import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    monotonically_increasing_id,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stressledger.functions.sql import aliased_exprs
from stressledger.llm.tasks import each_value, utf8
from stressledger.llm.warc_format import (
    CorruptArchiveError,
    digest,
    format_record,
    read_records,
    start_archive,
)
from stressledger.operators.joins import lookup, prefilter_by_keys
from stressledger.session import get_shuffle_partitions
from stressledger.sources.filesystem import StoragePath
from stressledger.sources.scratch import materialize

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)

# Extension header that stores a row's `page_id`. Lowercase because the reader lowercases names.
PAGE_ID_HEADER = "warc-page-id"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_MAIN_HEADERS = ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri")
_BATCH_BYTES = 4 * 2**20
_DICTIONARY_SAMPLE_BYTES = 2**19


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _encode_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _build_page_records(
    crawl: UUID, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[bytes]:
    """Yield a serialized WARC record for each page.

    A revisited record's ID is derived from its payload hash so that revisits can reference it.
    """
    partition_id = TaskContext.get().partitionId()
    for row_index, page in enumerate(chain.from_iterable(map(each_value, batches))):
        original = page["original"]
        is_revisit = page["is_revisit"]
        original_record_id = (
            original and f"<{uuid5(crawl, original['payload_key']).urn}>"
        )
        row_record_id = f"<{uuid5(crawl, f'{partition_id}/{row_index}').urn}>"
        headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": (
                original_record_id if page["is_revisited"] else row_record_id
            ),
            "WARC-Date": date,
            "WARC-Target-URI": _encode_target_uri(page["url"]),
            "WARC-Page-ID": page["page_id"],
            "WARC-Payload-Digest": digest(page["payload"]),
            "Content-Type": "application/http; msgtype=response",
        }
        if is_revisit:
            headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
            headers["WARC-Refers-To"] = original_record_id
            headers["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
            headers["WARC-Refers-To-Date"] = date
        http_header = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
        yield format_record(
            headers, http_header if is_revisit else http_header + page["payload"]
        )


def _write_partition(
    folder: str, max_bytes: int, level: int, records: Iterator[bytes]
) -> Iterator[str]:
    """Write a partition's records to archives and yield their URIs.

    Each archive is written to a hidden temporary file and renamed once complete, overwriting any
    output from another attempt of the same task.
    """
    filesystem, root = _resolve_filesystem(folder)
    for archive_index, first_record in enumerate(records):
        samples = [first_record]
        sampled_bytes = len(first_record)
        while sampled_bytes < _DICTIONARY_SAMPLE_BYTES and (
            record := next(records, None)
        ):
            samples.append(record)
            sampled_bytes += len(record)
        dictionary_frame, compressor = start_archive(samples, level)
        filename = (
            f"part-{TaskContext.get().partitionId():05}-{archive_index:03}.warc.zst"
        )
        temp_path = f"{root}/.{uuid4().hex}.open"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            n_bytes = stream.write(
                b"".join([dictionary_frame, *map(compressor.compress, samples)])
            )
            while n_bytes < max_bytes and (record := next(records, None)):
                n_bytes += stream.write(compressor.compress(record))
        filesystem.move(temp_path, f"{root}/{filename}")
        yield f"{folder}/{filename}"


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Flag duplicate payloads as revisits. Only candidate duplicates are shuffled."""
    payload_hash = when(length("payload") >= min_revisit_bytes, sha2("payload", 256))
    payloads = pages.select("page_id", "url", utf8("html").alias("payload"))
    payloads = payloads.withColumn("payload_key", payload_hash)
    key_counts = payloads.groupBy("payload_key").agg(
        *aliased_exprs(n="count(payload_key)")
    )
    duplicate_keys = materialize(key_counts.where("n > 1"))
    candidates = prefilter_by_keys(payloads, duplicate_keys, ["payload_key"])
    candidates = materialize(
        candidates.withColumn("row_id", monotonically_increasing_id())
    )

    keys = candidates.drop("payload").where("payload_key IS NOT NULL")
    original_agg = aliased_exprs(original="max((page_id, url, row_id, payload_key))")
    with_original = lookup(
        keys, keys.groupBy("payload_key").agg(*original_agg), ["payload_key"]
    )
    marked = candidates.join(
        with_original.select("row_id", "original"), "row_id", "left"
    )
    non_candidates = prefilter_by_keys(
        payloads, duplicate_keys, ["payload_key"], "left_anti"
    )
    combined = non_candidates.unionByName(
        marked.sortWithinPartitions("row_id"), allowMissingColumns=True
    )
    return combined.selectExpr(
        "page_id",
        "url",
        "payload",
        "original",
        "(original.row_id = row_id) IS TRUE AS is_revisited",
        "(original.row_id <> row_id) IS TRUE AS is_revisit",
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1_000,
    max_archive_bytes: int = 2**30,
    level: int = 3,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html`, and return the `archive` paths.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest
    `page_id` (nulls sort first) becomes the response record. All others, including exact duplicates
    of that row, become revisit records.

    A null `html` is written as an empty payload and a null `url` as about:blank. Other columns are
    ignored, and empty input produces no archives. Use a new folder, as existing files are not
    cleaned up.
    """
    output_dir = StoragePath(pages.sparkSession, folder)
    output_dir.create()
    write_records = partial(
        _write_partition, output_dir.uri(), max_archive_bytes, level
    )
    build_records = partial(
        _build_page_records, uuid4(), f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"archive": pa.array(write_records(build_records(batches)), pa.string())}
        )

    marked_pages = _mark_revisits(pages, min_revisit_bytes)
    return materialize(marked_pages.mapInArrow(write_partition, "archive string"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `archive` paths under a folder without opening the files."""
    options = {"pathGlobFilter": "*.warc.zst", "recursiveFileLookup": True}
    files = spark.read.load(folder, "binaryFile", **options)
    return files.select(col("_metadata.file_path").alias("archive"))


def read_archives(
    archives: DataFrame, strict: bool = True, max_record_bytes: int = 2**30
) -> DataFrame:
    """Read each distinct `archive` into `RECORD_SCHEMA`, validating lengths, headers and digests.

    A corrupt record fails the job. With `strict=False` it instead produces a row with only
    `archive`, `offset` and `problem` populated. Revisit records have an empty payload; see
    `resolve_revisits`. Null paths are skipped.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for uri in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            filesystem, path = _resolve_filesystem(uri)
            with io.BufferedReader(filesystem.open_input_file(path), 2**20) as stream:
                for offset, headers, payload, error in read_records(
                    stream, max_record_bytes
                ):
                    if error and strict:
                        raise CorruptArchiveError(f"{uri} at byte {offset}: {error}")
                    header_values = map(headers.get, _MAIN_HEADERS)
                    rows.append((uri, offset, *header_values, headers, payload, error))
                    if (
                        n_bytes := n_bytes + len(payload or b"") + 1_000
                    ) >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*rows)), RECORD_SCHEMA)
                        rows, n_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), RECORD_SCHEMA)

    n_partitions = get_shuffle_partitions(archives.sparkSession)
    archive_paths = (
        archives.select("archive").dropna().distinct().repartition(n_partitions)
    )
    return archive_paths.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add `original`, a struct of `columns` from the response record referenced by `refers_to`.

    It is null for records without a reference and for revisits whose response is not in `records`.
    """
    responses = records.where("record_type = 'response'").select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    records = records.drop("original")
    revisits = records.where("refers_to IS NOT NULL")
    resolved = lookup(
        revisits, responses.dropDuplicates(["refers_to"]), ["refers_to"], "left"
    )
    return resolved.unionByName(
        records.where("refers_to IS NULL"), allowMissingColumns=True
    )
