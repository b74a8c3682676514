"""Executor-side functions for listing CSV files and reading file splits as records.

Spark's built-in file sources are unsuitable here: they skip names that start with ``_`` or ``.``,
treat brackets as glob patterns, and fail the entire read if one path is missing.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs

from milepost.runtime import register_module_by_value

register_module_by_value(__name__)

LISTING_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_path": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
    }
)
# A split may begin inside a quoted field, so it is scanned once per possible initial quote state.
_SCAN_RESULT_TYPE = pa.struct(
    {"first_record": pa.int64(), "records": pa.int64(), "ends_inside": pa.int32()}
)
SPLIT_SCAN_SCHEMA = pa.schema(
    [
        *LISTING_SCHEMA,
        ("split", pa.int64()),
        ("end", pa.int64()),
        ("readings", pa.list_(_SCAN_RESULT_TYPE)),
    ]
)
RECORDS_PER_BATCH = 50_000

# Temporary, marker and checksum files that writers leave alongside their output.
_IGNORED_PATH_PATTERN = re.compile(
    r"/_temporary/|/_SUCCESS\Z|/\.[^/]*\.crc\Z|\._COPYING_\Z"
)
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_LINE_END = re.compile(rb"\r\n|\n|\r(?!\Z)")
_FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"?)?+[^,\r\n]*+'
_RECORD_PATTERN = re.compile(
    rb'[^"\r\n]++(?!")|(?=[^\r\n])%b(?:,%b)*+' % (_FIELD_PATTERN, _FIELD_PATTERN)
)


def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the files at each path, recursing into directories. Missing files have a null size."""
    for batch in batches:
        for chunk in batched(_iter_files(batch.to_pylist()), RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, LISTING_SCHEMA)


def survey_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan each line-aligned split for its first record, record count and final quote state."""
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            with _open(row["file_path"]) as file:
                offsets = (
                    min((row["split"] + n) * split_bytes, row["size"]) for n in range(2)
                )
                start, row["end"] = (
                    _find_line_start(file, offset, row["size"]) for offset in offsets
                )
                data = file.read_at(row["end"] - start, start)
            quote_states = (0, 1) if row["split"] else (0,)
            row["readings"] = [
                _scan_records(data, start, in_quotes) for in_quotes in quote_states
            ]
        yield pa.RecordBatch.from_pylist(rows, SPLIT_SCAN_SCHEMA)


def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the records between each ``start`` and ``end``, numbered from ``records_before + 1``."""
    for batch in batches:
        for row in batch.to_pylist():
            with _open(row["file_path"]) as file:
                data = file.read_at(row["end"] - row["start"], row["start"])
            records = (
                match[0].decode(errors="replace")
                for match in _RECORD_PATTERN.finditer(data)
            )
            for chunk in batched(
                enumerate(records, row["records_before"] + 1), RECORDS_PER_BATCH
            ):
                line_numbers, lines = zip(*chunk)
                file_ids = pa.repeat(row["file_id"], len(chunk))
                yield pa.record_batch(
                    {"file_id": file_ids, "line_no": line_numbers, "line_text": lines}
                )


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and the path within it, unparsed as names may contain any character."""
    uri_match = re.fullmatch(r"(\w+):(?://([^/]*))?(/.*)", path, re.DOTALL)
    if not uri_match or uri_match[1] == "file":
        return fs.LocalFileSystem(), os.path.abspath(
            uri_match[3] if uri_match else path
        )
    scheme = "s3" if uri_match[1] == "s3a" else uri_match[1]
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{uri_match[2] or ''}/")
    return filesystem, root.rstrip("/") + uri_match[3].rstrip("/")


def _open(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_path(path)
    return filesystem.open_input_file(fs_path)


def _iter_files(rows: list[dict]) -> Iterator[dict]:
    for row in rows:
        filesystem, fs_path = _resolve_path(row["file_path"])
        info = filesystem.get_file_info(fs_path)
        if info.type != fs.FileType.Directory:
            yield row | {"size": info.size, "modified": info.mtime_ns}
            continue
        for info in filesystem.get_file_info(fs.FileSelector(fs_path, recursive=True)):
            relative_path = info.path.removeprefix(fs_path)
            if info.is_file and not _IGNORED_PATH_PATTERN.search(relative_path):
                path = row["file_path"].rstrip("/") + relative_path
                yield {"file_path": path, "size": info.size, "modified": info.mtime_ns}


def _find_line_start(file: pa.NativeFile, offset: int, size: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 3 if file.read_at(3, 0) == _BYTE_ORDER_MARK else 0
    for start in range(offset - 1, size, 1 << 16):
        if match := _LINE_END.search(
            file.read_at(min((1 << 16) + 1, size - start), start)
        ):
            return start + match.end()
    return size


def _scan_records(data: bytes, start: int, in_quotes: int) -> dict:
    """Scan a split for records. A sentinel line forms its own record unless a quote is open."""
    first_offset, count = None, 0
    for record in _RECORD_PATTERN.finditer(b'"' * in_quotes + data + b"\nend"):
        offset = record.start() - in_quotes
        if 0 <= offset < len(data):
            first_offset = start + offset if first_offset is None else first_offset
            count = count + 1
    return {
        "first_record": first_offset,
        "records": count,
        "ends_inside": int(offset < len(data)),
    }
