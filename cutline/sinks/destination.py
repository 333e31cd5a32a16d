"""Output destinations for publishing job results.

An output's tables are versioned and replaced together. Its workbooks, reports and images have
stable URIs, so that links to them keep working, and are replaced individually.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr

from cutline.concurrency import Starter, side_by_side
from cutline.sinks.database import CatalogDatabase, Database, JdbcDatabase
from cutline.sinks.files import FileFolder
from cutline.sinks.versions import VersionLog
from cutline.storage import (
    join_uri,
    generate_temp_uri,
    qualify_uri,
    generate_unique_token,
    write_table,
)

_MANIFESTS = "manifests"


@dataclass(frozen=True)
class Release:
    """The tables and ``files`` of one run. Tables are committed only after all writes succeed.

    ``start`` runs a step in the background. The release waits for it and fails if the step fails.
    """

    folder: str
    files: FileFolder
    start: Starter
    _database: Database
    _swaps: ExitStack

    def path(self, *names: str) -> str:
        """Return a URI under the release folder."""
        return join_uri(self.folder, *names)

    def within(self, name: str) -> Self:
        """Return a view of this release that writes Parquet tables and files to subfolders."""
        files = self.files._replace(uri=join_uri(self.files.uri, name))
        return replace(self, folder=self.path(name), files=files)

    def write(
        self, df: DataFrame, name: str = "rows", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        return write_table(df, self.path(name), partition_by)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Stage the named SQL tables in the background and swap them in when the release ends."""
        for name, df in tables.items():
            self.start(self._swaps.enter_context, self._database.replacing(name, df))


class Destination:
    """A storage URI for files and Parquet tables, and a database for SQL tables.

    ``database`` is the name of a database in Spark's catalog, a JDBC URL, or a ``Database``.
    Omitting ``uri`` makes this a trial run: it uses a temporary folder in shared storage and,
    unless one is specified, a new catalog database, so it overwrites no published data.
    ``released`` lists the folders of the releases committed through this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str | None = None,
        database: str | Database | None = None,
    ):
        self._spark = spark
        self.released: list[str] = []
        self.uri = uri or generate_temp_uri(spark, "output")
        database = database or (
            "cutline" if uri else f"cutline_trial_{generate_unique_token()}"
        )
        self.database = (
            self._connect(database) if isinstance(database, str) else database
        )

    def _connect(self, name_or_url: str) -> Database:
        if name_or_url.startswith("jdbc:"):
            return JdbcDatabase(self._spark, name_or_url)
        return CatalogDatabase(self._spark, name_or_url, self.path("sql", name_or_url))

    def path(self, *names: str) -> str:
        """Return a URI under the destination root."""
        return join_uri(self.uri, *names)

    def files(self, output: str, *names: str) -> str:
        """Return the stable URI of the files folder of ``output``, or of a file in it."""
        return self.path(output, "files", *names)

    @contextmanager
    def release(self, output: str, files: str | None = None) -> Iterator[Release]:
        """Yield an empty release that replaces ``output`` if the block succeeds.

        ``files`` overrides the target URI for files, which defaults to the output's own folder.
        """
        version_log = VersionLog(self._spark, self.path(output))
        with (
            version_log.writing(version_log.next_number(), is_full=True) as folder,
            self._filling(folder, files or self.files(output)) as release,
        ):
            yield release
        self.released.append(folder)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace SQL tables by name. All tables are staged before any is swapped in."""
        with self._filling(self.uri, self.uri) as release:
            release.replace_tables(tables)

    @contextmanager
    def _filling(self, folder: str, files: str) -> Iterator[Release]:
        with ExitStack() as table_swaps, side_by_side(self._spark) as start:
            file_folder = FileFolder(files, join_uri(folder, _MANIFESTS))
            yield Release(folder, file_folder, start, self.database, table_swaps)

    def current(self, output: str, *names: str) -> str:
        """Return the folder of the latest release of ``output``, or a URI under it."""
        live_versions = VersionLog(self._spark, self.path(output)).live()
        if not live_versions:
            raise FileNotFoundError(f"{output} has not been published to {self.uri}")
        return join_uri(live_versions[-1].folder, *names)

    def stale_files(self, output: str) -> DataFrame:
        """Return the ``file_name`` of each file in ``output`` not written by its latest release.

        Cutline never deletes files from earlier runs, so these must be cleaned up separately.
        """
        reader = self._spark.read
        folder = join_uri(qualify_uri(self._spark, self.files(output)), "")
        stored_files = reader.load(folder, "binaryFile", recursiveFileLookup=True)
        manifest = reader.load(
            self.current(output, _MANIFESTS), "parquet", recursiveFileLookup=True
        )
        names = stored_files.select(
            substr("path", lit(len(folder) + 1)).alias("file_name")
        )
        return names.join(manifest, "file_name", "left_anti")
