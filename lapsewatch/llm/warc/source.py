"""The ``warc`` format for ``spark.read`` and ``DataFrame.write``; call `register` first.

The reader takes a file or directory on any file system that PyArrow supports. Filters on the header
columns and on ``file`` are pushed down and evaluated before a record's block is read. Options:

* ``payloads``: set to false to read headers only.
* ``partitionBytes``: approximate input size per task. Files are not split.
* ``minPartitions``: minimum number of tasks, capped at the number of files.

Spark 4.1 reuses the filters it last pushed into a ``load()`` for all later queries on it. Load
once per query, or use `pages.read_archives`, which is not affected.

The writer appends gzipped archives to a directory. Files become visible only after the whole job
succeeds, so task retries do not create duplicates. Options: ``fileBytes``, ``compressionLevel``.
"""

import heapq
import io
import math
import operator
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.llm.warc.records import (
    HEADER_FIELDS,
    CorruptArchiveError,
    Record,
    encode_record,
    gzip_member,
    read_records,
)

SCHEMA = (
    "record_type string, record_id string, date string, target_uri string, refers_to string, "
    "payload_digest string, content_type string, content_length long, "
    "headers map<string, string>, http_head binary, payload binary, file string"
)

FILE_BYTES = PARTITION_BYTES = 128 << 20
COMPRESSION_LEVEL = 4

_BATCH_ROWS, _BATCH_BYTES = 4096, 8 << 20
_BUFFER_BYTES = 1 << 18

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> ds.DataSourceArrowWriter:
        if overwrite:
            raise ValueError(
                "Archives are never overwritten. Append, or write to a new folder."
            )
        return WarcWriter(self.options)


class WarcReader(ds.DataSourceReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]) -> None:
        self.schema = to_arrow_schema(schema)
        self.path = _absolute_path(options["path"])
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self.min_partitions = int(options.get("minPartitions", 1))
        self.conditions: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self.conditions = [f for f in filters if _is_header_filter(f)]
        return [f for f in filters if not _is_header_filter(f)]

    def partitions(self) -> Sequence[ds.InputPartition]:
        """Greedily assign files, largest first, to the currently smallest partition."""
        archives = sorted(
            _list_archives(self.path), key=lambda info: (-info.size, info.path)
        )
        target_partitions = math.ceil(
            sum(info.size for info in archives) / self.partition_bytes
        )
        num_partitions = max(
            min(max(target_partitions, self.min_partitions), len(archives)), 1
        )
        heap = [(0, partition_id, []) for partition_id in range(num_partitions)]
        for archive in archives:
            size, partition_id, paths = heap[0]
            paths.append(archive.path)
            heapq.heapreplace(heap, (size + archive.size, partition_id, paths))
        return [ds.InputPartition(paths) for _, _, paths in heap]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in chain.from_iterable(map(self._records, partition.value)):
            buffer.append(record)
            buffered_bytes += len(record.get("payload", b""))
            if len(buffer) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, self.schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, self.schema)

    def _records(self, path: str) -> Iterator[Record]:
        def matches_filters(record: Record) -> bool:
            return all(
                _evaluate_filter(f, {**record, "file": path}) for f in self.conditions
            )

        filesystem, _ = _resolve_filesystem(self.path)
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            try:
                for record in read_records(file, matches_filters, self.payloads):
                    yield {**record, "file": path}
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, options: Mapping[str, str]) -> None:
        self.path = _absolute_path(options["path"])
        self.file_bytes = int(options.get("fileBytes", FILE_BYTES))
        self.level = int(options.get("compressionLevel", COMPRESSION_LEVEL))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, folder = _resolve_filesystem(self.path)
        filesystem.create_dir(folder)
        chunks = (
            batch[i : i + 256] for batch in iterator for i in range(0, len(batch), 256)
        )
        records = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        members = (gzip_member(encode_record(record), self.level) for record in records)
        names = []
        for first_member in members:
            names.append(f"{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{folder}/_{names[-1]}", None, _BUFFER_BYTES
            ) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if file.tell() >= self.file_bytes:
                        break
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, folder = _resolve_filesystem(self.path)
        filesystem.create_dir(folder)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{folder}/_{name}", f"{folder}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, folder = _resolve_filesystem(self.path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            filesystem.delete_file(f"{folder}/_{name}")


def _absolute_path(path: str) -> str:
    return path if ":/" in path else os.path.abspath(path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    filesystem, location = fs.FileSystem.from_uri(path)
    return filesystem, location.rstrip("/")


def _list_archives(path: str) -> list[fs.FileInfo]:
    """List the file at ``path``, or the archives under it, skipping ``_`` and ``.`` prefixes."""
    filesystem, root = _resolve_filesystem(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    return [
        info
        for info in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if info.is_file
        and info.path.endswith((".warc", ".warc.gz"))
        and not any(
            part.startswith(("_", ".")) for part in info.path[len(root) :].split("/")
        )
    ]


def _is_header_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_header_filter(condition.child)
    supported = (*_COMPARISONS, ds.EqualNullSafe, ds.In, ds.IsNull, ds.IsNotNull)
    return isinstance(condition, supported) and ".".join(condition.attribute) in (
        *HEADER_FIELDS,
        "file",
    )


def _evaluate_filter(condition: ds.Filter, record: Record) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, record)
        return None if child_result is None else not child_result
    value = record[condition.attribute[0]]
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, ds.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)
