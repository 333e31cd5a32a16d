"""Score requests and shortlists with a caller-supplied model."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    expr,
    size,
    sort_array,
    struct,
    to_json,
)

from cutline.operators.bands import RankedProgrammes
from cutline.operators.scoring import (
    DEFAULT_BATCH_SIZE,
    Scorer,
    score_batches,
    score_raw_requests,
)
from cutline.plans.inputs import (
    BAND_COLUMNS,
    read_latest_requests,
    read_pool,
    read_requests,
)
from cutline.plans.shortlists import match_requests
from cutline.schemas import MARKET_KEYS, PROGRAMME_KEYS
from cutline.sinks.destination import Destination

_REQUEST_FEATURES = ["student_rank", "rank_lo", "rank_hi"]


def safe_share_scorer(body: str, token: str | None) -> str:
    """Score locally, returning the fraction of each band from the student's rank to ``rank_hi``."""
    shares = [
        (
            None
            if None in (rank, low, high) or high <= low
            else (high - rank) / (high - low)
        )
        for rank, low, high in json.loads(body)["data"]
    ]
    return json.dumps(shares)


def batch_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    scorer: Scorer = safe_share_scorer,
    token: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Score each request's rank and band in batches, returning the result as ``model_score``."""
    records = read_requests(spark, data_dir, *_REQUEST_FEATURES).select(
        "request_id", to_json(array(*_REQUEST_FEATURES)).alias("record_json")
    )
    scored = score_batches(records, "record_json", scorer, token, batch_size)
    return scored.selectExpr(
        *records.columns, "double(nullif(reply, 'null')) AS model_score"
    )


def remote_model_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    scorer: Scorer,
    token: str | None = None,
    programmes_per_page: int = 200,
    to: Destination | None = None,
) -> DataFrame:
    """Send each student's current shortlist to a hosted model and publish the raw responses.

    Shortlists are paginated to bound the request size. Each page is one call, and its row holds
    the unmodified response in ``reply`` or, if the call fails, an ``error``.
    """
    to = to or Destination(spark)
    detail_columns = [*PROGRAMME_KEYS, "seats", "tuition", "pool_rank"]
    students = read_latest_requests(
        spark, data_dir, "request_id", "student_rank", *BAND_COLUMNS
    )
    pool = read_pool(spark, data_dir).select("pool_id", *MARKET_KEYS, *detail_columns)
    page_no = ceil(col("list_pos") / programmes_per_page).cast("int").alias("page_no")
    pages = (
        match_requests(students, RankedProgrammes(pool))
        .groupBy("student_id", "request_id", "student_rank", page_no)
        .agg(
            sort_array(collect_list(struct("list_pos", *detail_columns))).alias(
                "programmes"
            )
        )
        .select(
            "student_id",
            "request_id",
            "page_no",
            size("programmes").alias("n_programmes"),
            expr(
                "to_json(struct(array(struct(student_rank, programmes)) AS data)) AS body"
            ),
        )
    )
    with to.release("remote_model_analysis") as release:
        return release.write(score_raw_requests(pages, scorer, token))
