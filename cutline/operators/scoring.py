"""Batch and per-row scoring with a caller-supplied model."""

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from cutline.sizing import repartition_if_small

# Takes a JSON body ``{"data": [record, ...]}`` and a bearer token, and returns the model's
# response text. Spark may rerun a task, so calls should have no side effects.
Scorer = Callable[[str, str | None], str]

DEFAULT_BATCH_SIZE = 1000


def score_batches(
    df: DataFrame,
    record_col: str,
    scorer: Scorer,
    token: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Score the JSON records in ``record_col`` in batches and add each JSON result as ``reply``.

    The scorer must return a JSON array with one value per record.
    Results are appended to their rows within the task, so a retried batch creates no duplicates.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                rows = batch.slice(start, batch_size)
                body = '{"data": [' + ",".join(rows[record_col].to_pylist()) + "]}"
                predictions = json.loads(scorer(body, token))
                if (
                    not isinstance(predictions, list)
                    or len(predictions) != rows.num_rows
                ):
                    raise ValueError("the scorer did not answer the records one by one")
                replies = [
                    json.dumps(prediction, ensure_ascii=False)
                    for prediction in predictions
                ]
                yield rows.append_column("reply", pa.array(replies, pa.string()))

    schema = StructType([*df.schema, StructField("reply", StringType())])
    return repartition_if_small(df, *df.columns).mapInArrow(score_partition, schema)


def score_raw_requests(
    df: DataFrame, scorer: Scorer, token: str | None = None
) -> DataFrame:
    """Replace each row's ``body`` with the scorer's raw ``reply``, or an ``error`` on failure."""
    passthrough_cols = [name for name in df.columns if name != "body"]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, body in enumerate(batch["body"]):
                result = _call_scorer(scorer, body.as_py(), token)
                result_arrays = [pa.array([text], pa.string()) for text in result]
                columns = [
                    *batch.select(passthrough_cols).slice(i, 1).columns,
                    *result_arrays,
                ]
                yield pa.record_batch(columns, [*passthrough_cols, "reply", "error"])

    schema = (
        StructType([*df.select(passthrough_cols).schema])
        .add("reply", "string")
        .add("error", "string")
    )
    return repartition_if_small(df, *passthrough_cols).mapInArrow(
        score_partition, schema
    )


def _call_scorer(
    scorer: Scorer, body: str, token: str | None
) -> tuple[str | None, str | None]:
    """Return ``(reply, error)``. The scorer is user code, so any exception fails only this call."""
    try:
        return scorer(body, token), None
    except Exception as error:
        return None, f"{type(error).__name__}: {error}"
