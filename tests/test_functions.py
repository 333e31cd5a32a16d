import pytest
from pyspark.sql.functions import array, lit
from cutline.functions import labels, numbers, text, tracks


def evaluate(spark, column):
    return spark.range(1).select(column).first()[0]


def test_labels(spark):
    yes = lit("是")
    no = lit("否")
    null = lit(None)
    assert evaluate(spark, labels.tuition_label(lit(5000), lit(4))) == "5000（4年）"
    assert evaluate(spark, labels.tuition_label(null, lit(4))) is None
    assert evaluate(spark, labels.capital_label(lit("南市"), yes)) == "南市（省会）"
    assert evaluate(spark, labels.capital_label(lit("南市"), null)) == "南市"
    assert evaluate(spark, labels.capital_label(null, yes)) is None
    assert evaluate(spark, labels.level_tags({"a": yes, "b": null, "c": yes})) == "a,c"
    assert evaluate(spark, labels.level_tags({"a": no})) == ""


def test_buckets_round_down(spark):
    buckets = [numbers.score_bucket(lit(score), 5) for score in (300, 304, 305, -1)]
    assert evaluate(spark, array(*buckets)) == [300, 300, 305, -5]


def test_rejects_unknown_subject_group():
    with pytest.raises(ValueError, match="unknown subject group"):
        tracks.resolve_track("艺")
