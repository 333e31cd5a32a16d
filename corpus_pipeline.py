"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py DATA OUTPUT``.

Each stage takes a session, the previous stage's output, and the data directory, which also contains
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
Null or empty text passes through every stage and is packed as a single end token. Rows are
deduplicated on id and text, null ids sort last, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cutline.llm import decontamination, jaccard_join, line_dedup, queries, toxicity
from cutline.session import build_session
from cutline.storage import join_uri, create_session_dir, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    training_docs = queries.read(spark, sf_dir)
    labels = queries.read(spark, sf_dir, "labels")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity_model(training_docs, labels))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents with no lines left."""
    deduplicated = line_dedup.dedup_lines(docs)
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        return deduplicated.withColumn("n_chars", length("text").cast(n_chars_type))
    return deduplicated


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard >= 0.8 on 5-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, n=5, min_percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from the benchmark, or a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per chunk with its token ids."""
    return queries.training_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under ``output``.

    If ``output`` is omitted, results are kept in the shared directory until the application ends.
    """
    output = output or create_session_dir(spark, "pipeline")
    docs = queries.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), join_uri(output, name))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Clean and pack a text corpus.")
    parser.add_argument(
        "data", help="folder or URI of the documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder or URI for the result of each stage")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
