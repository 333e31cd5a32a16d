"""Write individually named files from tasks, which Spark's built-in writers do not support."""

import posixpath
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from cutline.operators.ordered import Order
from cutline.sizing import repartition_for_compute
from cutline.storage import join_uri, qualify_uri, generate_unique_token, write_table

Assembler = Callable[[Iterable[bytes]], bytes]

_MANIFEST_FIELDS = pa.schema(
    {
        "file_name": pa.string(),
        "n_bytes": pa.int64(),
        "n_parts": pa.int64(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
    }
)
_FILES_PER_BATCH = 1000

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class FileFolder(NamedTuple):
    """An output folder and the separate location of its file manifests."""

    uri: str
    manifests: str


def write_files(
    df: DataFrame,
    folder: str | FileFolder,
    order: Order,
    part: Column,
    assemble: Assembler = b"".join,
    part_id: Column | None = None,
    is_gathered: bool = False,
) -> DataFrame:
    """Write one file per ``file_name`` in ``df``, treating it as a path relative to ``folder``.

    Spark groups the rows by file and sorts them by ``order``. ``assemble`` iterates over a file's
    non-null ``part`` values, with strings encoded as UTF-8, and returns the file's bytes. Existing
    files are replaced atomically, so task retries are idempotent. Set ``is_gathered`` to skip the
    shuffle when each file's rows are already in a single partition.

    Returns the manifest: ``file_name``, ``n_bytes``, ``n_parts``, and the ``part_id`` of the first
    and last part as ``first_id`` and ``last_id``. A missing part ID defaults to 0.
    """
    if isinstance(folder, str):
        folder = FileFolder(folder, join_uri(folder, "_manifests"))
    target_uri = qualify_uri(df.sparkSession, folder.uri)
    part_id = (lit(0) if part_id is None else zeroifnull(part_id)).cast("bigint")
    parts = (
        (df if is_gathered else repartition_for_compute(df, "file_name"))
        .sortWithinPartitions("file_name", *order)
        .select(
            "file_name", part.cast("binary").alias("part"), part_id.alias("part_id")
        )
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write_bytes = file_writer(target_uri)
        rows = (row for batch in batches for row in _iter_rows(batch))
        manifest_entries = (
            _write_file(name, file_rows, assemble, write_bytes)
            for name, file_rows in groupby(rows, itemgetter(0))
        )
        while manifest_batch := list(islice(manifest_entries, _FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(manifest_batch, _MANIFEST_FIELDS)

    manifest = parts.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_FIELDS))
    return write_table(manifest, join_uri(folder.manifests, generate_unique_token()))


def read_manifest_files(manifest: DataFrame, folder: FileFolder) -> DataFrame:
    """Read ``file_name`` and ``body`` for each file in a manifest, without listing the folder."""
    source_uri = qualify_uri(manifest.sparkSession, folder.uri)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_arrow_location(source_uri)
        for (name,) in (row for batch in batches for row in _iter_rows(batch)):
            with file_system.open_input_file(posixpath.join(root, name)) as file:
                yield pa.record_batch({"file_name": [name], "body": [file.read()]})

    file_names = repartition_for_compute(manifest.select("file_name"), "file_name")
    return file_names.mapInArrow(read_partition, "file_name string, body binary")


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over row tuples via NumPy, which is ten times as fast as Arrow's own conversion."""
    return zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns)
    )


def _write_file(
    name: str,
    rows: Iterable[tuple],
    assemble: Assembler,
    write_bytes: Callable[[str, bytes], None],
) -> dict[str, Any]:
    part_ids = []

    def iter_parts() -> Iterator[bytes]:
        for _, part, part_id in rows:
            if part is not None:
                part_ids.append(part_id)
                yield part

    content = assemble(iter_parts())
    write_bytes(name, content)
    boundary_ids = (
        {"first_id": part_ids[0], "last_id": part_ids[-1]} if part_ids else {}
    )
    return {
        "file_name": name,
        "n_bytes": len(content),
        "n_parts": len(part_ids),
        **boundary_ids,
    }


def resolve_arrow_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop URI to an Arrow file system and path for use in a task."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}")


def file_writer(folder: str) -> Callable[[str, bytes], None]:
    """Return a function that atomically writes a file under a qualified Hadoop URI."""
    file_system, root = resolve_arrow_location(folder)
    is_hierarchical = file_system.type_name in ("local", "hdfs")
    temp_name = f".{generate_unique_token()}.draft"

    def write_bytes(name: str, content: bytes) -> None:
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} is not a path below the output folder")
        path = posixpath.join(root, name)
        # Object store uploads are atomic. Other file systems need a temporary file and a rename.
        write_path = (
            posixpath.join(posixpath.dirname(path), temp_name)
            if is_hierarchical
            else path
        )
        if is_hierarchical:
            file_system.create_dir(posixpath.dirname(path))
        with file_system.open_output_stream(write_path, compression=None) as stream:
            stream.write(content)
        if is_hierarchical:
            file_system.move(write_path, path)

    return write_bytes
