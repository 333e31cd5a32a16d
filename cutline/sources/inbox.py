"""The landing directory for files submitted by areas and advisers."""

import re
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr

from cutline.sources.folders import read_files
from cutline.storage import join_uri, qualify_uri


class Inbox:
    """Reader for files under ``folder``: an absolute path, a URI or a path within ``data_dir``.

    As with any Spark file source, names starting with a dot or an underscore are ignored.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: str, pattern: str = "*"
    ):
        is_absolute = re.match(r"/|\w+:/", folder)
        self._spark = spark
        self._root = join_uri(
            qualify_uri(spark, folder if is_absolute else join_uri(data_dir, folder)),
            "",
        )
        self._files = read_files(spark, self._root, pattern, time_column="modified_at")

    def files(self) -> DataFrame:
        """Return each file's relative ``path``, plus ``modified_at`` and ``body`` if non-empty."""
        non_empty_files = self._files.withColumn(
            "path", substr("path", lit(len(self._root) + 1))
        )
        # Spark includes empty files in its listing but produces no rows for them.
        root_depth = urlsplit(self._root, allow_fragments=False).path.count("/")
        paths = [
            unquote(urlsplit(uri).path).split("/", root_depth)[-1]
            for uri in non_empty_files.inputFiles()
        ]
        all_files = self._spark.createDataFrame(
            pa.table({"path": pa.array(paths, pa.string())})
        )
        empty_files = all_files.join(
            non_empty_files.select("path"), "path", "left_anti"
        )
        return non_empty_files.unionByName(empty_files, allowMissingColumns=True)
