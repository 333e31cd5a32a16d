import pytest

from cutline.plans.advice_pack import student_advice_pack

POOL_SHEET_ROWS = [
    ["院校代码", "去年提档位次", None, "专业名称", "学费", "去年提档位次"],
    ["0012", "5e4", "no header", "数学", 4800, "again"],
    [12, 49_000, None, "数学"],
    ["0013", "51000", None, None, "待定"],
    ["0014", 50_999.5, None, "历史学"],
    ["0015", 51_001, None, "数学"],
    ["0016", "新增", None, "数学"],
]


def test_rejects_unknown_subject_group(spark, empty_dir):
    with pytest.raises(ValueError, match="unknown subject group"):
        student_advice_pack(spark, empty_dir, group="艺")
