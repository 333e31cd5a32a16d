"""Jobs that run each operator on the full tables in a data directory and return rows of metrics.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32

from cutline.llm import (
    decontamination,
    jaccard_join,
    language_model,
    line_dedup,
    packing,
    pii,
    quality,
    substring_dedup,
    token_store,
    toxicity,
)
from cutline.llm.tokenizer import resolve_vocabulary_path
from cutline.sources.tables import get_table_uri
from cutline.storage import create_session_dir

PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
STORE_VOCABULARY = "byte_bpe_50k.json"
STORE_END_ID = 2
KEY_ENV_VAR = "CUTLINE_SURROGATE_KEY"


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_uri(data_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``. False if null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a hidden Markov model trained on six of seven folds."""
    return language_model.fit_and_score(read(spark, data_dir), held_out=in_fold(2, 7))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed."""
    return line_dedup.line_report(read(spark, data_dir))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    groups = jaccard_join.similar_groups(read(spark, data_dir), n=3, min_percent=90)
    component_id = col("leader.doc_id").alias("component_id")
    return groups.select("doc.doc_id", "n_shingles", component_id, "n_members")


def training_pieces(docs: DataFrame, tokenizer_dir: str = "") -> DataFrame:
    """Pack ``docs`` into 2048-token sequences and return the pieces with token ids and checksums."""
    vocabulary_path = resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    pieces = packing.explode_pieces(
        packing.pack_documents(docs, vocabulary_path, PACKING_END_ID)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    return training_pieces(read(spark, data_dir), tokenizer_dir).drop("token_ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on the labels of four of five folds."""
    docs = read(spark, data_dir)
    held_out = in_fold(0, 5)
    model = toxicity.fit_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII and secrets replaced by surrogates.

    The key is read from ``$CUTLINE_SURROGATE_KEY``, or derived from the corpus if unset or empty.
    """
    key = os.environ.get(KEY_ENV_VAR, "").encode() or None
    return pii.replace_private_data(read(spark, data_dir), key).selectExpr(
        "doc_id", "text", "bigint(size(replaced)) AS n_replaced"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = "", store: str = ""
) -> DataFrame:
    """Write all documents to a token store (temporary by default) and list its contents."""
    store = store or create_session_dir(spark, "tokens")
    vocabulary_path = resolve_vocabulary_path(STORE_VOCABULARY, tokenizer_dir)
    token_store.write_token_store(
        read(spark, data_dir), store, vocabulary_path, STORE_END_ID
    )
    return token_store.read_token_store(spark, store).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from the benchmark."""
    docs = read(spark, data_dir)
    leaks = decontamination.find_leaks(
        docs, read(spark, data_dir, "benchmark"), window=10
    )
    return decontamination.contamination_report(docs, leaks).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "longest_match",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each document as kept or rejected using rules with cutoffs certified per language."""
    verdicts, _ = quality.evaluate_quality(
        read(spark, data_dir), read(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return verdicts.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and return per-document statistics."""
    return substring_dedup.remove_duplicate_substrings(
        read(spark, data_dir), min_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


JOBS = {
    job.__name__: job
    for job in (
        language_model_scores,
        deduplicated_lines,
        jaccard_components,
        packed_sequences,
        toxicity_scores,
        pseudonymised_texts,
        stored_tokens,
        benchmark_contamination,
        quality_verdicts,
        deduplicated_substrings,
    )
}
