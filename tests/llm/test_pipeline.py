"""Tests for the end-to-end pipeline and for every query on empty input."""

import pytest

import corpus_pipeline
from cutline.llm import queries
from cutline.sources.tables import get_table_uri
from tests.llm.texts import edited, make_edge_case_rows, generate_text, table

QUERIES = [*queries.JOBS.values(), corpus_pipeline.run]


def write_input_tables(spark, data_dir, docs, labels=(), benchmark=()):
    docs = [(*row, None, row[1] and len(row[1]) or 0) for row in docs]
    tables = {
        "documents": table(
            spark, docs, "doc_id bigint, text string, lang string, n_chars int"
        ),
        "labels": table(spark, labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": table(spark, benchmark, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(get_table_uri(str(data_dir), name))
    return str(data_dir)


@pytest.fixture(
    scope="module", params=[[], [(1, None), (None, "")]], ids=["no rows", "no text"]
)
def hollow(request, spark, tmp_path_factory):
    return write_input_tables(
        spark, tmp_path_factory.mktemp("hollow"), request.param
    ), len(request.param)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_or_texts_yield_one_row_per_document(spark, hollow, query):
    data_dir, n_docs = hollow
    assert len(query(spark, data_dir).collect()) == n_docs


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    # "grexnok" is a placeholder for a toxic word.
    labelled = [
        (n, generate_text(n, 40) + " grexnok" * (n % 4 == 0)) for n in range(200)
    ]
    original = generate_text(300, 300)
    injected_docs = {
        300: original,
        301: original,
        302: edited(original, 1, 2).replace(" ", "\n", 1).replace("u ", "u\n", 10),
        303: f"{generate_text(303, 30)}\n{labelled[1][1].upper().replace('SS', 'ß')}",
        304: f"{generate_text(304, 30)} {generate_text(400, 12)}",
    }
    data_dir = write_input_tables(
        spark,
        tmp_path,
        [*labelled, *injected_docs.items(), *make_edge_case_rows()],
        [(n, 1, int(n % 4 == 0)) for n in range(160)],
        [(1, generate_text(400, 12))],
    )
    pieces = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    before = queries.read(spark, data_dir)
    removed_by_stage = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        after = spark.read.parquet(str(tmp_path / "out" / name))
        assert after.dtypes == before.dtypes
        removed = before.select("doc_id").exceptAll(after.select("doc_id"))
        removed_by_stage.append({row.doc_id for row in removed.collect()})
        before = after
    assert removed_by_stage == [set(range(0, 200, 4)), {301, 1007}, {302}, {304}]
    shortened = before.filter("doc_id = 303").first()
    assert (shortened.text, shortened.n_chars) == (
        generate_text(303, 30),
        len(generate_text(303, 30)),
    )
    assert pieces.filter("start = 0").count() == before.count()
