"""Deduplication for streams with at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row for each id, no matter how late its duplicates arrive.

    Spark shuffles all duplicates of an id to the task that holds its state. To avoid skew, a first
    pass salted with the input partition id reduces a burst of redeliveries to a few rows.
    """
    salted = stream.withColumn("_salt", spark_partition_id())
    return (
        salted.dropDuplicates([id_column, "_salt"])
        .drop("_salt")
        .dropDuplicates([id_column])
    )
