"""Graduate employment statistics by major."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lag, try_divide, when

from cutline.operators.skew import lookup_join, materialise_with_stats
from cutline.sinks.destination import Destination
from cutline.sources.tables import read_table

_COHORT_KEYS = ["major_name", "class_year"]


def filter_valid_surveys(surveys: DataFrame) -> DataFrame:
    """Keep surveys with a non-null major and valid graduate and employment counts."""
    return surveys.filter(
        "major_name IS NOT NULL AND graduates > 0 AND employed BETWEEN 0 AND graduates"
    )


def major_job_market(
    spark: SparkSession, data_dir: str, *, to: Destination | None = None
) -> DataFrame:
    """Publish each major's employment rate, pay, yearly trend, and top and rising industries.

    An industry's share is its hires divided by total graduates. The trend and the rising industry
    are year-over-year comparisons, and are null if the prior year's cohort was not surveyed.
    """
    to = to or Destination(spark)
    surveys = filter_valid_surveys(read_table(spark, data_dir, "graduate_surveys"))
    pay_filter = "FILTER (WHERE monthly_pay > 0)"
    cohorts = surveys.groupBy(*_COHORT_KEYS).agg(
        F.sum("graduates").alias("n_graduates"),
        expr("sum(employed) / sum(graduates) AS employment_rate"),
        try_divide(
            expr(f"sum(double(employed) * monthly_pay) {pay_filter}"),
            expr(f"sum(employed) {pay_filter}"),
        ).alias("mean_pay"),
    )
    cohorts = materialise_with_stats(
        _with_prior_year(cohorts, ["major_name"], "n_graduates", "employment_rate")
    )
    job_market = cohorts.join(
        _summarise_industries(surveys, cohorts), _COHORT_KEYS, "left"
    ).selectExpr(
        *_COHORT_KEYS,
        "n_graduates",
        "employment_rate",
        "mean_pay",
        "employment_rate - employment_rate_before AS rate_change",
        "top_industry",
        "rising_industry",
    )
    with to.release("major_job_market") as release:
        return release.write(job_market)


def _with_prior_year(df: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("class_year")
    has_prior_year = lag("class_year").over(window) + 1 == col("class_year")
    return df.withColumns(
        {f"{c}_before": when(has_prior_year, lag(c).over(window)) for c in columns}
    )


def _summarise_industries(surveys: DataFrame, cohorts: DataFrame) -> DataFrame:
    hires = (
        surveys.select(*_COHORT_KEYS, inline("industries"))
        .filter("industry IS NOT NULL AND hires > 0")
        .groupBy(*_COHORT_KEYS, "industry")
        .agg(F.sum("hires").cast("decimal(18, 0)").alias("hires"))
    )
    hires_with_prior = materialise_with_stats(
        _with_prior_year(hires, ["major_name", "industry"], "hires")
    )
    # Scale the change in share by both cohort sizes, so it is an integer and ties are exact.
    scaled_share_change = expr(
        "hires * n_graduates_before - zeroifnull(hires_before) * n_graduates"
    )
    return (
        lookup_join(hires_with_prior, cohorts, _COHORT_KEYS)
        .withColumn("rise", scaled_share_change)
        .groupBy(*_COHORT_KEYS)
        .agg(
            expr("min((-hires, industry)).industry AS top_industry"),
            expr(
                "min(if(rise > 0, (-rise, industry), NULL)).industry AS rising_industry"
            ),
        )
    )
