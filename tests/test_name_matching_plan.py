"""A small name table explodes into many join keys, which must never be collected to the driver."""

from cutline.jobs import JOBS
from tests import made_up
from tests.comparison import assert_same_rows


def test_name_blocking_keys_are_not_broadcast(spark, tmp_path, capsys):
    data_dir = made_up.write_tables(
        tmp_path,
        school_listings=[{"school_name": "甲乙理工大学"}],
        admission_plans=[{"school_name": "甲丙理工大学"}],
    )
    suggestions_df = JOBS["school_name_suggestions"](spark, data_dir)
    suggestions_df.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [_rest" in plan and "BroadcastHashJoin [_rest" not in plan
    assert_same_rows(suggestions_df, [("甲丙理工大学", 1, "甲乙理工大学", 1)])
