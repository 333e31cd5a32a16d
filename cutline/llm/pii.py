"""Pseudonymize personal data and secrets with realistic surrogate values.

All mentions of an entity get the same surrogate, regardless of document or spelling. Surrogates are
unique per entity and never collide with an original value found in the corpus. Only texts with a
mention are materialized and shuffled. The rest are read by a second scan and passed through.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, isnull, lit, make_valid_utf8, xxhash64

from cutline.llm import corpus, surrogates
from cutline.llm.entities import find_mentions
from cutline.operators.skew import lookup_join

_ENTITY_KEY_COLUMNS = ["kind", "identity"]


def replace_private_data(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace names, addresses, phone, card and identity numbers, and secrets in every row.

    The result is deterministic for a given ``key`` and corpus. Keep the key secret: it can be used
    to confirm a guessed original value. It defaults to a digest of all texts that have a mention,
    which only someone with access to those texts can compute.

    Returns ``doc_id``, the new ``text``, which is unchanged if it has no mention or is null, and
    the ``replaced`` spans of the original text, in code points, with their kind.
    """
    if key == b"":
        raise ValueError("key must not be empty")
    texts = corpus.select_texts(docs, corpus.doc(), isnull("text").alias("is_null"))
    texts = texts.withColumn("text", make_valid_utf8("text"))
    with corpus.scratch_tables(docs.sparkSession) as materialize:
        annotated = materialize(_with_mentions(texts.drop("is_null")))
        mentions = materialize(annotated.select("doc", inline("mentions")))
        key = key or _compute_corpus_digest(annotated)
        entities = mentions.groupBy(*_ENTITY_KEY_COLUMNS).agg(
            F.max("style").alias("style")
        )
        replacements = lookup_join(
            mentions, assign_surrogates(entities, key, materialize), _ENTITY_KEY_COLUMNS
        )
        sorted_edits_expr = expr(
            "sort_array(collect_set(struct(start, end, kind, surrogate))) AS edits"
        )
        edits = replacements.groupBy("doc").agg(sorted_edits_expr)
        rewritten = corpus.keep_result(
            _rewrite_texts(annotated.drop("mentions").join(edits, "doc"))
        )
    unchanged = _without_mentions(texts).selectExpr(
        "doc.doc_id", "if(is_null, NULL, text)", "array()"
    )
    return rewritten.union(unchanged)


def assign_surrogates(
    entities: DataFrame, key: bytes, materialize: corpus.Materializer
) -> DataFrame:
    """Assign each distinct ``kind`` and ``identity`` a ``surrogate`` of the gender in ``style``.

    Each pass generates a candidate for every unassigned entity. Candidates that match an original
    value or an assigned surrogate are rejected. If several entities get the same candidate, it is
    assigned to the smallest ``identity``.
    """
    unassigned = materialize(entities)
    originals = unassigned.selectExpr("kind", "identity AS surrogate")
    assignments = []
    for attempt in count():
        reserved = reduce(
            DataFrame.union, (df.drop("identity") for df in assignments), originals
        )
        by_surrogate = _propose_surrogates(unassigned, key, attempt).groupBy(
            "kind", "surrogate"
        )
        candidates = by_surrogate.agg(F.min("identity").alias("identity"))
        assignments.append(
            materialize(candidates.join(reserved, ["kind", "surrogate"], "left_anti"))
        )
        unassigned = materialize(
            unassigned.join(assignments[-1], _ENTITY_KEY_COLUMNS, "left_anti")
        )
        if unassigned.isEmpty():
            return reduce(DataFrame.union, assignments)


def _with_mentions(texts: DataFrame) -> DataFrame:
    def detect_mentions(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for batch in corpus.split_batches(batches):
            if mentions_by_row := dict(find_mentions(batch["text"])):
                yield *batch.take(list(mentions_by_row)).columns, list(
                    mentions_by_row.values()
                )

    mention_type = (
        "struct<start: int, end: int, kind: string, style: string, identity: string>"
    )
    schema = f"doc {corpus.DOC_KEY_TYPE}, text string, mentions array<{mention_type}>"
    return corpus.map_batches(texts, detect_mentions, schema)


def _without_mentions(texts: DataFrame) -> DataFrame:
    def drop_rows_with_mentions(batches: corpus.Batches) -> corpus.Batches:
        for batch in corpus.split_batches(batches):
            rows_with_mentions = [row for row, _ in find_mentions(batch["text"])]
            yield batch.take(np.delete(np.arange(len(batch)), rows_with_mentions))

    return texts.mapInArrow(drop_rows_with_mentions, texts.schema)


def _compute_corpus_digest(texts: DataFrame) -> bytes:
    hash_sums = [
        F.sum(xxhash64(lit(salt), "doc").cast("decimal(28, 0)")) for salt in range(4)
    ]
    return " ".join(map(str, texts.agg(*hash_sums).first())).encode()


def _propose_surrogates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    def generate_candidates(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for batch in batches:
            candidates = [
                surrogates.generate_surrogate(key, attempt=attempt, **row)
                for row in batch.to_pylist()
            ]
            yield batch["kind"], batch["identity"], candidates

    return corpus.map_batches(
        entities, generate_candidates, "kind string, identity string, surrogate string"
    )


def _rewrite_texts(texts: DataFrame) -> DataFrame:
    def rewrite(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for batch in corpus.split_batches(batches):
            edits = batch["edits"].to_pylist()
            edited_texts = list(map(_apply_edits, batch["text"].to_pylist(), edits))
            yield batch["doc"].field("doc_id"), edited_texts, edits

    span_type = "struct<start: int, end: int, kind: string>"
    return corpus.map_batches(
        texts, rewrite, f"doc_id long, text string, replaced array<{span_type}>"
    )


def _apply_edits(text: str, edits: list[dict]) -> str:
    parts, prev_end = [], 0
    for start, end, kind, surrogate in map(dict.values, edits):
        parts += [
            text[prev_end:start],
            surrogates.match_original_format(text[start:end], kind, surrogate),
        ]
        prev_end = end
    return "".join([*parts, text[prev_end:]])
