"""Distributed listing, reading and moving of large numbers of small files.

Bronze holds up to one file per event. Spark's file source keeps the entire listing on the driver,
skips empty files, and cannot use a join to select which files to open. Here the listing is a
regular DataFrame, so a loader can anti-join it against its load history before reading any content.

Names starting with '.' or '_' are markers, checksums or temporary files. They are excluded from
listings, except for files ending in '.json', as other producers may not follow this convention.
"""

import io
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mintmart.functions.text import non_empty
from mintmart.session import Item, Result, checkpointed, configure, create_literal_df
from mintmart.sources.keys import escape_key, unescape_key
from mintmart.sources.state import Folder

Batches = Iterable[pa.RecordBatch]

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "object_key": pa.string(),
        "is_folder": pa.bool_(),
        "bytes": pa.int64(),
        "landed_at": pa.timestamp("us", "UTC"),
    }
)
_CHUNK_SCHEMA = pa.schema(
    {"object_key": pa.string(), "piece": pa.int32(), "content": pa.binary()}
)

# Depth of each listing pass: the usual two-level prefix, source and type; then date and hour.
_BRONZE_LEVELS = (4, 2)
_DATE_PARTITION_PATTERN = re.compile(r"(?:^|/)dt=(\d{4}-\d\d-\d\d)\Z")
_ROWS_PER_BATCH = 10_000
_CHUNK_BYTES = 1 << 20
_FILES_PER_TASK = 10_000
_BYTES_PER_TASK = 128 << 20

# In-flight requests per task. Object store requests are dominated by latency.
_MAX_CONCURRENT_REQUESTS = 8


def list_objects(
    spark: SparkSession, folder: str, since: date | None = None
) -> DataFrame:
    """List `path`, `object_key`, `bytes` and `landed_at` for all files under `folder`, if it exists.

    Subfolders are repartitioned between passes, so a skewed source is still listed by many tasks.
    `dt=<day>` partitions earlier than `since` are pruned.
    """
    uri = Folder(configure(spark), folder).uri
    schema = from_arrow_schema(_LISTING_SCHEMA)
    entries_df = create_literal_df(spark, [("", "", True, None, None)], schema)
    for levels in _BRONZE_LEVELS:
        entries_df = _repartition_for_io(
            entries_df.mapInArrow(partial(_walk, uri, levels, since), schema), "path"
        )
    return entries_df.mapInArrow(partial(_walk, uri, math.inf, since), schema).drop(
        "is_folder"
    )


def list_folders(folders_df: DataFrame, root: str) -> DataFrame:
    """List `path` and `object_key` for each folder's files, using the folder's key as key prefix."""
    uri = Folder(folders_df.sparkSession, root).uri

    def list_files(batches: Batches) -> Batches:
        filesystem, root_path = _open(uri)
        files = (
            file | {"object_key": folder["object_key"]}
            for folder in _iter_rows(batches)
            for file in _list_children(filesystem, root_path, folder["path"])
        )
        return _to_record_batches(files, _LISTING_SCHEMA)

    listing_df = _repartition_for_io(folders_df, "path").mapInArrow(
        list_files, from_arrow_schema(_LISTING_SCHEMA)
    )
    key = F.concat_ws(
        "/", non_empty(F.col("object_key")), F.substring_index("path", "/", -1)
    )
    return listing_df.select("path", key.alias("object_key"))


def read_objects(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the listed files as `object_key` and `content`.

    Small files are not shuffled after being fetched. Large JSON Lines files are split at line
    boundaries into multiple rows and repartitioned, so no task has to hold or parse an entire file.
    A file containing a single JSON array is returned as one row.
    """
    uri = Folder(listing_df.sparkSession, folder).uri
    schema = from_arrow_schema(_CHUNK_SCHEMA)
    listing_df = checkpointed(listing_df.select("path", "object_key", "bytes"))
    is_large = F.col("bytes") > _CHUNK_BYTES
    agg_exprs = F.count("*"), F.zeroifnull(F.sum("bytes")), F.bool_or(is_large)
    file_count, size, has_large_files = listing_df.agg(*agg_exprs).first()
    tasks = max(file_count // _FILES_PER_TASK, size // _BYTES_PER_TASK)

    def fetch_files(
        files_df: DataFrame, fetch: Callable[[str, Batches], Batches]
    ) -> DataFrame:
        return _repartition_for_io(files_df, "path", tasks=tasks).mapInArrow(
            partial(fetch, uri), schema
        )

    content_df = fetch_files(listing_df.where(~is_large), _fetch_whole)
    if has_large_files:
        chunks_df = fetch_files(listing_df.where(is_large), _fetch_in_chunks)
        content_df = content_df.unionByName(
            _repartition_for_io(chunks_df, "object_key", "piece", tasks=tasks)
        )
    return content_df.select("object_key", F.col("content").cast("string"))


def write_objects(files_df: DataFrame, folder: str) -> int:
    """Write each row's `content` to the file for its `object_key` and return the number written."""

    def write_object(filesystem: fs.FileSystem, root: str, row: dict) -> None:
        target_path = f"{root}/{escape_key(row['object_key'])}"
        parent = target_path.rpartition("/")[0]
        temp_path = f"{parent}/.{uuid.uuid4().hex}"
        filesystem.create_dir(parent)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(row["content"])
        filesystem.move(temp_path, target_path)

    content_df = files_df.select("object_key", F.col("content").cast("binary"))
    return _for_each(
        _repartition_for_io(content_df, "object_key"), folder, write_object
    )


def move_objects(moves_df: DataFrame, folder: str) -> int:
    """Move each row's file from `path` to the location for its `object_key` within `folder`.

    Moves are idempotent so tasks can be retried: if the source is missing and the target exists,
    an earlier attempt is assumed to have moved the file.
    """

    def move_object(filesystem: fs.FileSystem, root: str, row: dict) -> None:
        source_path = f"{root}/{row['path']}"
        target_path = f"{root}/{escape_key(row['object_key'])}"
        filesystem.create_dir(target_path.rpartition("/")[0])
        try:
            filesystem.move(source_path, target_path)
        except OSError:
            if (
                filesystem.get_file_info(source_path).is_file
                or not filesystem.get_file_info(target_path).is_file
            ):
                raise

    return _for_each(
        _repartition_for_io(moves_df.select("path", "object_key"), "path"),
        folder,
        move_object,
    )


def pieces(lines: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Group lines into chunks of about `size` bytes, always yielding at least one chunk.

    Splits occur only before a line that starts a JSON object, and never in content that starts with
    an array, so the chunks all parse as JSON Lines if and only if the full content does.
    """
    chunk, first_byte = bytearray(), b""
    for line in lines:
        if (
            len(chunk) >= size
            and first_byte not in (b"", b"[")
            and line.startswith(b"{")
        ):
            yield bytes(chunk)
            chunk.clear()
        first_byte = first_byte or line.lstrip()[:1]
        chunk += line
    yield bytes(chunk)


def _repartition_for_io(df: DataFrame, *keys: str, tasks: int = 0) -> DataFrame:
    """Repartition to at least one partition per core, since rows are small but I/O-intensive."""
    return df.repartition(
        max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def _map_concurrently(
    func: Callable[[Item], Result], items: Iterator[Item]
) -> Iterator[Result]:
    """Apply `func` to items in a thread pool, buffering a bounded number of results."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        while batch := list(islice(items, 4 * _MAX_CONCURRENT_REQUESTS)):
            yield from pool.map(func, batch)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _to_record_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("content", b""))
        if buffered_bytes >= _CHUNK_BYTES or len(buffer) >= _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _for_each(
    df: DataFrame, folder: str, action: Callable[[fs.FileSystem, str, dict], None]
) -> int:
    uri = Folder(df.sparkSession, folder).uri

    def process_partition(batches: Batches) -> Batches:
        filesystem, root = _open(uri)
        processed_count = sum(
            1
            for _ in _map_concurrently(
                partial(action, filesystem, root), _iter_rows(batches)
            )
        )
        yield pa.record_batch({"done": [processed_count]})

    return (
        df.mapInArrow(process_partition, "done bigint").agg(F.sum("done")).first()[0]
        or 0
    )


def _walk(uri: str, levels: float, since: date | None, batches: Batches) -> Batches:
    """Recursively expand each folder into its contents, up to `levels` deep."""
    filesystem, root = _open(uri)

    def expand_folders(
        entries: Iterable[dict], remaining_levels: float
    ) -> Iterator[dict]:
        for entry in entries:
            date_match = (
                since
                and entry["is_folder"]
                and _DATE_PARTITION_PATTERN.search(entry["path"])
            )
            if date_match and date_match[1] < since.isoformat():
                continue
            if entry["is_folder"] and remaining_levels:
                yield from expand_folders(
                    _list_children(filesystem, root, entry["path"]),
                    remaining_levels - 1,
                )
            else:
                yield entry

    return _to_record_batches(
        expand_folders(_iter_rows(batches), levels), _LISTING_SCHEMA
    )


def _list_children(filesystem: fs.FileSystem, root: str, parent: str) -> Iterator[dict]:
    selector = fs.FileSelector(f"{root}/{parent}".rstrip("/"), allow_not_found=True)
    for info in filesystem.get_file_info(selector):
        is_json_file = info.is_file and info.base_name.endswith(".json")
        if is_json_file or not info.base_name.startswith((".", "_")):
            path = f"{parent}/{info.base_name}".lstrip("/")
            entry = (path, unescape_key(path), not info.is_file, info.size, info.mtime)
            yield dict(zip(_LISTING_SCHEMA.names, entry))


def _fetch_whole(uri: str, batches: Batches) -> Batches:
    filesystem, root = _open(uri)

    def fetch_file(row: dict) -> dict:
        with filesystem.open_input_stream(
            f"{root}/{row['path']}", compression=None
        ) as stream:
            return {
                "object_key": row["object_key"],
                "piece": 0,
                "content": stream.read(),
            }

    return _to_record_batches(
        _map_concurrently(fetch_file, _iter_rows(batches)), _CHUNK_SCHEMA
    )


def _fetch_in_chunks(uri: str, batches: Batches) -> Batches:
    filesystem, root = _open(uri)

    def iter_chunks() -> Iterator[dict]:
        for row in _iter_rows(batches):
            with filesystem.open_input_stream(
                f"{root}/{row['path']}", compression=None
            ) as stream:
                for index, chunk in enumerate(
                    pieces(io.BufferedReader(stream), _CHUNK_BYTES)
                ):
                    yield {
                        "object_key": row["object_key"],
                        "piece": index,
                        "content": chunk,
                    }

    return _to_record_batches(iter_chunks(), _CHUNK_SCHEMA)
