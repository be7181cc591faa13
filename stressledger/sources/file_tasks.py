"""Executor-side file I/O, implemented as `mapInArrow` functions over Arrow batches.

These use Arrow filesystems because Spark's file source skips names that start with "_" or "."
and holds the entire listing on the driver.
"""

import posixpath
import re
from collections.abc import Iterable, Iterator
from datetime import datetime

import pyarrow as pa
from pyarrow import fs

from stressledger.sources.sheet_values import UnreadableWorkbookError, read_sheet

Batches = Iterator[pa.RecordBatch]

LISTING_SCHEMA = pa.schema(
    [
        ("src_file", pa.string()),
        ("size_bytes", pa.int64()),
        ("saved_at", pa.timestamp("us")),
        ("is_folder", pa.bool_()),
    ]
)
DECODED_SCHEMA = pa.schema(
    [
        ("src_file", pa.string()),
        ("sheet", pa.string()),
        ("problem", pa.string()),
        ("row_no", pa.int32()),
        ("texts", pa.list_(pa.string())),
        ("numbers", pa.list_(pa.float64())),
    ]
)

_BATCH_ROWS = 1_000


def _open_root(root_uri: str) -> tuple[fs.FileSystem, str]:
    filesystem, root = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root_uri))
    return filesystem, root.rstrip("/") + "/"


def _iter_records(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    rows = iter(rows)
    while chunk := [row for _, row in zip(range(_BATCH_ROWS), rows)]:
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def _to_naive_utc(timestamp: datetime | None) -> datetime | None:
    return timestamp and timestamp.replace(tzinfo=None)


def list_folders(root_uri: str, budget: int, batches: Batches) -> Batches:
    """Recursively list the files under each folder in `src_file`.

    After `budget` entries, the task stops recursing and returns the remaining subfolders
    unvisited, so that a large subtree can be redistributed across tasks.
    """

    def iter_entries() -> Iterator[tuple]:
        filesystem, root = _open_root(root_uri)
        num_entries = 0
        for record in _iter_records(batches):
            stack = [record["src_file"]]
            while stack:
                for entry in filesystem.get_file_info(
                    fs.FileSelector(root + stack.pop())
                ):
                    num_entries += 1
                    path = entry.path.removeprefix(root)
                    if entry.type == fs.FileType.Directory:
                        stack.append(path)
                    elif entry.type == fs.FileType.File:
                        yield path, entry.size, _to_naive_utc(entry.mtime), False
                while stack and num_entries >= budget:
                    yield stack.pop(), None, None, True

    return _to_batches(iter_entries(), LISTING_SCHEMA)


def _iter_sheet_rows(
    src_file: str, content: bytes, requested_sheet: str | None
) -> Iterator[tuple]:
    try:
        sheet_name, sheet = read_sheet(content, requested_sheet)
    except UnreadableWorkbookError as error:
        yield src_file, None, str(error), None, None, None
        return
    yield src_file, sheet_name, None, None, None, None
    columns = range(1, max(map(max, sheet.values()), default=0) + 1)
    for row_no in range(1, max(sheet, default=0) + 1):
        row = sheet.get(row_no, {})
        texts, numbers = zip(*(row.get(col_no, (None, None)) for col_no in columns))
        yield src_file, sheet_name, None, row_no, texts, numbers


def decode_files(root_uri: str | None, batches: Batches) -> Batches:
    """Decode the `sheet` of each `src_file`, read from `root_uri` if given, else `file_bytes`."""

    def iter_rows() -> Iterator[tuple]:
        filesystem, root = _open_root(root_uri) if root_uri else (None, None)
        for record in _iter_records(batches):
            src_file = record["src_file"]
            content = record.get("file_bytes")
            if filesystem:
                try:
                    with filesystem.open_input_stream(
                        root + src_file, compression=None
                    ) as stream:
                        content = stream.read()
                except (FileNotFoundError, PermissionError) as error:
                    yield src_file, None, type(error).__name__, None, None, None
                    continue
            yield from _iter_sheet_rows(src_file, content, record["sheet"])

    return _to_batches(iter_rows(), DECODED_SCHEMA)


def write_files(root_uri: str, batches: Batches) -> Batches:
    """Write each row's `file_bytes` to its `src_file` under the root. Retries are idempotent."""
    filesystem, root = _open_root(root_uri)
    for batch in batches:
        for record in batch.to_pylist():
            if {"", ".", ".."} & set(record["src_file"].split("/")):
                raise ValueError(
                    f"Not a plain path under the root: {record['src_file']}"
                )
            path = root + record["src_file"]
            filesystem.create_dir(posixpath.dirname(path))
            with filesystem.open_output_stream(path, compression=None) as stream:
                stream.write(record["file_bytes"])
        yield batch.select(["src_file"])
