"""Score document toxicity with a recurrent network over sliding windows.

The network is trained on the driver using a bounded sample, then broadcast.
Scoring is a column expression and requires no shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length

from cutline.llm import corpus
from cutline.llm.window_classifier import (
    ClassifierSettings,
    WindowClassifier,
    train_classifier,
)

THRESHOLD = 0.5

_SLICE_BYTES = 4 << 20


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 3000,
    max_bytes_per_class: int = 8 << 20,
    settings: ClassifierSettings = ClassifierSettings(),
) -> WindowClassifier:
    """Train on a deduplicated sample of full texts, within the per-class row and byte limits.

    ``labels`` has columns ``doc_id`` and ``toxic``; values other than 1 or 0 count as unlabelled.
    A text with conflicting labels is treated as toxic. With no toxic examples, all scores are 0.
    """
    parsed_labels = labels.select(
        corpus.doc_id(), col("toxic").try_cast("int").alias("toxic")
    )
    doc_sizes = docs.select(
        corpus.doc_id(), corpus.doc(), octet_length(corpus.text()).alias("size")
    )
    distinct_examples = (
        doc_sizes.join(parsed_labels.filter("toxic IN (0, 1)").distinct(), "doc_id")
        .filter(col("size") <= max_bytes_per_class)
        .groupBy("doc.text_hash", "size")
        .agg(F.min("doc_id").alias("doc_id"), expr("max(toxic) = 1 AS toxic"))
    )
    with corpus.scratch_tables(docs.sparkSession) as materialize:
        sorted_examples = materialize(distinct_examples).orderBy("text_hash")
        toxic, non_toxic = (
            sorted_examples.filter(condition).limit(max_rows_per_class)
            for condition in ("toxic", "!toxic")
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("toxic").orderBy("text_hash")
        )
        sampled_examples = (
            toxic.union(non_toxic)
            .withColumn("fits", cumulative_bytes <= max_bytes_per_class)
            .filter("fits")
        )
        sample_keys = sampled_examples.selectExpr(
            "struct(doc_id, text_hash) AS doc", "toxic"
        )
        texts = docs.select(corpus.doc(), corpus.text()).join(
            broadcast(sample_keys), "doc"
        )
        sample = texts.select("doc.text_hash", "text", "toxic").distinct().toArrow()
    _, text, is_toxic = sample.sort_by("text_hash").columns
    return train_classifier(text.combine_chunks(), is_toxic.to_numpy(), settings)


def toxicity_score(spark: SparkSession, model: WindowClassifier) -> Column:
    """Return a column with the probability that ``text`` is toxic. Texts without words score 0."""
    broadcast_model = corpus.broadcast(spark, model)
    return corpus.map_text(
        lambda texts: broadcast_model.value.scores(texts), "double", _SLICE_BYTES
    )


def score_toxicity(docs: DataFrame, model: WindowClassifier) -> DataFrame:
    """Return the ``doc_id`` and toxicity ``score`` of every row."""
    score = toxicity_score(docs.sparkSession, model).alias("score")
    return corpus.select_texts(docs, corpus.doc_id()).select("doc_id", score)


def drop_toxic(
    docs: DataFrame, model: WindowClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only rows that score below ``threshold``, preserving all columns."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < threshold)
