from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr, lit

from cutline.plans.plan_exports import plan_tables_replace
from cutline.sinks.destination import Destination
from cutline.sinks.files import write_files
from cutline.sinks.tables import AppendTable, UpsertTable
from cutline.sinks.versions import VersionLog
from cutline.sinks.workbooks import write_workbooks
from cutline.storage import (
    scratch_folder,
    get_checkpoint_dir,
    generate_unique_token,
    write_table,
)
from tests import plain
from tests.comparison import assert_matches_definition, assert_same_rows


def test_failed_release_preserves_previous_release(spark, to):
    with pytest.raises(FileNotFoundError):
        to.current("output")
    with to.release("output") as first:
        Path(first.folder).mkdir(parents=True)
    with pytest.raises(InterruptedError), to.release("output"):
        raise InterruptedError
    assert to.current("output") == first.folder
    with to.release("output") as third:
        assert to.current("output") == first.folder
    assert to.current("output") == third.folder
    assert VersionLog(spark, to.path("output")).superseded() == [first.folder]


def test_release_fails_when_nested_step_fails(to):
    with pytest.raises(ZeroDivisionError), to.release("output") as release:
        release.start(release.start, divmod, 1, 0)
    with pytest.raises(FileNotFoundError):
        to.current("output")


def test_scratch_folder_is_removed_after_use(spark):
    with scratch_folder(spark) as folder:
        assert write_table(spark.range(3), folder).count() == 3
    assert not Path(folder).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_replayed_batch_is_appended_once(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(table.read(), [(0,), (1,)])


@pytest.mark.parametrize("compact_every", [2, 16])
def test_upsert_keeps_latest_rows_per_key(spark, tmp_path, compact_every):
    schema = "key string, at int, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], ["at"], compact_every)
    batches = [
        [("a", 5, 1), ("a", 5, 2), ("b", None, 3), ("c", 1, 4), ("c", 1, 5)],
        [("a", 4, 6), ("b", 1, 7)],
        [("c", 2, 8), ("b", 1, 7)],
        [("d", 1, 9), ("c", 1, 4)],
    ]
    for batch_id, rows in enumerate(batches):
        table.merge(spark.createDataFrame(rows, schema), batch_id)
    expected = [("a", 5, 1), ("a", 5, 2), ("b", 1, 7), ("c", 2, 8), ("d", 1, 9)]
    assert_same_rows(table.read(), expected)
    assert len(VersionLog(spark, str(tmp_path)).live()) <= compact_every


def test_workbooks_roll_over_and_empty_ones_are_written(spark, tmp_path, either_size):
    folder = str(tmp_path / "with space" / "志愿")
    df = spark.range(25).selectExpr("'long' AS name", "id", "lpad(id, 3, '0') AS code")
    names_df = spark.range(1).selectExpr("explode(array('long', 'empty')) AS name")
    headers = {"id": "n", "code": "<code>"}
    write_workbooks(
        df, folder, col("name"), ["id"], headers, always=names_df, rows_per_book=10
    )
    sheets = {
        name: plain.parse_sheet(body)
        for name, body in plain.read_local_files(folder, ".xlsx").items()
    }
    assert {
        name: [row[2] for row in sheet.rows.values()] for name, sheet in sheets.items()
    } == {
        "empty.xlsx": [],
        "long.xlsx": [f"{i:03}" for i in range(10)],
        "long.more/2.xlsx": [f"{i:03}" for i in range(10, 20)],
        "long.more/3.xlsx": [f"{i:03}" for i in range(20, 25)],
    }
    assert all(sheet.headers == {1: "n", 2: "<code>"} for sheet in sheets.values())
    assert {col_no for _, col_no in sheets["long.xlsx"].numeric} == {1}


def test_task_retry_does_not_duplicate_files(spark, tmp_path):
    def flaky_concat(parts):
        content = b"".join(parts)
        if content.startswith(b"9") and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")
        return content

    df = spark.range(20).selectExpr("string(id % 10) || '.txt' AS file_name", "id")
    manifest_df = write_files(
        df, str(tmp_path), ["id"], expr("string(id)"), flaky_concat
    )
    expected = {f"{i}.txt": f"{i}{i + 10}".encode() for i in range(10)}
    assert plain.read_local_files(str(tmp_path), ".txt") == expected
    assert_same_rows(manifest_df.select("file_name"), zip(expected))


@pytest.mark.parametrize("name", ["../outside", "a/../../outside", ""])
def test_file_name_must_resolve_inside_output_folder(spark, tmp_path, name):
    files_df = spark.range(1).withColumn("file_name", lit(name))
    with pytest.raises(PythonException, match="below the output folder"):
        write_files(files_df, str(tmp_path / "inside"), [], lit("text"))


@pytest.fixture
def embedded_database(spark, tmp_path):
    """Return a destination backed by in-process Derby, which is enough for JDBC in local mode."""
    return Destination(
        spark, str(tmp_path), f"jdbc:derby:memory:{generate_unique_token()};create=true"
    )


def test_plan_tables_round_trip_through_jdbc(spark, awkward_dir, embedded_database):
    result_df = plan_tables_replace(spark, awkward_dir, to=embedded_database)
    assert_matches_definition(result_df, awkward_dir, "plan_tables_replace")


@pytest.mark.parametrize("destination", ["to", "embedded_database"])
def test_failed_load_preserves_previous_sql_table(spark, request, destination):
    database = request.getfixturevalue(destination).database
    database.replace("numbers", spark.range(2))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        database.replace("numbers", failing_df)
    assert_same_rows(database.read("numbers"), [(0,), (1,)])
    database.replace("numbers", spark.range(0).selectExpr("'new' AS other"))
    assert database.read("numbers").columns == ["other"]
    assert database.read("numbers").count() == 0


@pytest.mark.parametrize("destination", ["to", "embedded_database"])
def test_release_replaces_tables_only_if_all_loads_succeed(spark, request, destination):
    to = request.getfixturevalue(destination)
    with to.release("output") as release:
        release.replace_tables({"one": spark.range(1), "two": spark.range(2)})
    failing_df = spark.range(1).selectExpr("bigint(raise_error('stopped')) AS id")
    with pytest.raises(Exception, match="stopped"), to.release("output") as release:
        release.replace_tables({"one": spark.range(5), "two": failing_df})
    assert [to.database.read(table).count() for table in ("one", "two")] == [1, 2]


def test_interrupted_schema_change_preserves_previous_table(spark, to, monkeypatch):
    def interrupt(*args):
        raise InterruptedError

    to.database.replace("shapes", spark.range(2))
    monkeypatch.setattr(spark.catalog, "createTable", interrupt)
    to.database.replace("shapes", spark.range(3))
    with pytest.raises(InterruptedError):
        to.database.replace("shapes", spark.range(1).toDF("other"))
    assert_same_rows(to.database.read("shapes"), zip(range(3)))


def test_rejects_sql_injection_in_table_name(spark, to):
    with pytest.raises(ValueError, match="plain SQL name"):
        to.database.replace("a; DROP TABLE b", spark.range(1))
