import pytest
from pyspark.errors import PySparkException

from cutline.sources.folders import read_workbooks_with_inferred_schema, read_workbooks
from tests import made_up
from tests.comparison import assert_same_rows


def test_reads_all_rows_of_multi_chunk_workbook(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(made_up.make_workbook([["n"], *zip(range(4500))]))
    df = read_workbooks(spark, tmp_path.as_uri(), {"value": "n", "absent": "m"}).drop(
        "path"
    )
    assert_same_rows(df, [(i + 2, str(i), None) for i in range(4500)])


def test_corrupt_workbook_raises_with_file_name(spark, tmp_path):
    (tmp_path / "b.xlsx").write_bytes(b"made up, and not a workbook")
    with pytest.raises(PySparkException, match="b.xlsx: not_a_workbook"):
        read_workbooks(spark, tmp_path.as_uri(), {"value": "n"}).collect()


def test_schema_inference_merges_columns_by_header_and_widens_types(spark, tmp_path):
    first = [
        ["院校代码", "whole", "mixed", 985],
        ["0012", 1e16, 1, "是"],
        [12, None, 2, 3],
    ]
    second = [["mixed", "whole", "a.b"], [2.5, 7, "NA"]]
    (tmp_path / "deeper").mkdir()
    (tmp_path / "a.xlsx").write_bytes(made_up.make_workbook(first))
    (tmp_path / "deeper" / "b.xlsx").write_bytes(made_up.make_workbook(second))
    df = read_workbooks_with_inferred_schema(spark, tmp_path.as_uri()).drop(
        "path", "row_no"
    )
    assert df.dtypes == [
        ("mixed", "double"),
        ("院校代码", "string"),
        ("whole", "bigint"),
        ("a.b", "string"),
        ("985", "string"),
    ]
    expected = [(1.0, "0012", 10**16, None, "是"), (2.0, "12", None, None, "3")]
    assert_same_rows(df, [*expected, (2.5, None, 7, None, None)])
