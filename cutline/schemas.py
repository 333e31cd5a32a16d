"""Input table schemas, shared key columns, and column-to-header mappings for workbooks."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Candidates are ranked per market (area and track), so ranks are only comparable within a market.
MARKET_KEYS = ["area_id", "track"]
MARKET_YEAR_KEYS = ["area_id", "exam_year", "track"]
PROGRAMME_KEYS = ["school_name", "major_name"]

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PROGRAMME_TYPES = dict(
    school_code=_TEXT, school_name=_TEXT, major_code=_TEXT, major_name=_TEXT
)
_POOL_TYPES = dict(
    area_id=_LONG,
    track=_TEXT,
    **_PROGRAMME_TYPES,
    seats=_INT,
    tuition=_INT,
    last_year_rank=_TEXT,
)

PROGRAMME_COLUMNS = list(_PROGRAMME_TYPES)
POOL_COLUMNS = list(_POOL_TYPES)
STRENGTHS = ["maths", "science", "language", "arts", "social"]

TABLES = {
    "admission_plans": _table(
        plan_id=_LONG,
        area_id=_LONG,
        exam_year=_INT,
        **_PROGRAMME_TYPES,
        note=_TEXT,
        second_subject=_TEXT,
        plan_type=_TEXT,
        batch=_TEXT,
        category=_TEXT,
        seats=_INT,
        tuition=_INT,
        duration_years=_INT,
    ),
    "school_listings": _table(
        listing_id=_LONG,
        area_id=_LONG,
        track=_TEXT,
        school_code=_TEXT,
        school_name=_TEXT,
        province=_TEXT,
        city=_TEXT,
        is_capital=_TEXT,
        is_985=_TEXT,
        is_211=_TEXT,
        is_double_first=_TEXT,
    ),
    "cutoff_scores": _table(
        area_id=_LONG,
        exam_year=_INT,
        track=_TEXT,
        school_name=_TEXT,
        major_name=_TEXT,
        cutoff_score=_INT,
    ),
    "score_ranks": _table(
        area_id=_LONG, exam_year=_INT, track=_TEXT, score=_INT, score_rank=_LONG
    ),
    "score_sheets": _table(
        line_id=_LONG,
        area_id=_LONG,
        exam_year=_INT,
        score_label=_TEXT,
        physics_count=_TEXT,
        physics_cum=_TEXT,
        history_count=_TEXT,
        history_cum=_TEXT,
    ),
    "programme_pool": _table(pool_id=_LONG, **_POOL_TYPES),
    "pool_updates": _table(
        update_id=_LONG,
        pool_id=_LONG,
        withdrawn=BooleanType(),
        **_POOL_TYPES,
        changed_at=_TIME,
        received_at=_TIME,
    ),
    "student_requests": _table(
        request_id=_LONG,
        student_id=_LONG,
        student_name=_TEXT,
        area_id=_LONG,
        subject_group=_TEXT,
        student_rank=_LONG,
        rank_lo=_LONG,
        rank_hi=_LONG,
        submitted_at=_TIME,
        received_at=_TIME,
    ),
    "filed_choices": _table(
        choice_id=_LONG,
        student_id=_LONG,
        student_rank=_LONG,
        choice_no=_INT,
        pool_id=_LONG,
        reached=BooleanType(),
    ),
    "student_profiles": _table(
        student_id=_LONG,
        interests=ArrayType(_TEXT),
        strengths=_table(**dict.fromkeys(STRENGTHS, _INT)),
    ),
    "graduate_surveys": _table(
        survey_id=_LONG,
        class_year=_INT,
        school_code=_TEXT,
        major_name=_TEXT,
        graduates=_INT,
        employed=_INT,
        monthly_pay=_INT,
        industries=ArrayType(_table(industry=_TEXT, hires=_INT)),
    ),
    "score_pages": _table(
        page_id=_LONG,
        url=_TEXT,
        area_id=_LONG,
        exam_year=_INT,
        layout=_TEXT,
        fetched_at=_TIME,
        body=BinaryType(),
    ),
    "workbook_files": _table(
        file_id=_LONG,
        file_name=_TEXT,
        area_id=_LONG,
        exam_year=_INT,
        file_kind=_TEXT,
        track=_TEXT,
        uploaded_at=_TIME,
        body=BinaryType(),
    ),
}

# Maps each column to its header in input and output workbooks.
HEADERS = {
    "school_code": "院校代码",
    "school_name": "院校名称",
    "major_code": "专业代码",
    "major_name": "专业名称",
    "note": "简注",
    "second_subject": "次选科目",
    "plan_type": "计划性质",
    "batch": "批次名称",
    "category": "科类名称",
    "seats": "计划数",
    "tuition": "学费",
    "duration_years": "学制",
    "tuition_label": "学费（学制）",
    "province": "省份",
    "city": "城市",
    "school_level": "学校水平",
    "cutoff_score": "投档分",
    "score_rank": "位次",
    "last_year_rank": "去年提档位次",
    "pool_rank": "去年提档位次",
    "score": "分数档次",
    "physics_count": "物理(人数)",
    "physics_cum": "物理(累计人数)",
    "history_count": "历史(人数)",
    "history_cum": "历史(累计人数)",
}

# Codes look numeric but must stay strings to preserve leading zeros.
CODE_HEADERS = (HEADERS["school_code"], HEADERS["major_code"])


def get_headers(*columns: str) -> dict[str, str]:
    """Map each column to its workbook header. Unmapped columns, such as IDs, keep their name."""
    return {column: HEADERS.get(column, column) for column in columns}


# Expected columns and their headers for each kind of uploaded workbook.
UPLOAD_HEADERS = {
    "plan": get_headers(
        *PROGRAMME_COLUMNS,
        "note",
        "second_subject",
        "plan_type",
        "batch",
        "category",
        "seats",
        "tuition",
        "duration_years",
    ),
    "schools": {
        "school_code": "院校代码",
        "school_name": "院校",
        "province": "院校省份",
        "city": "院校城市",
        "is_capital": "是否省会",
        "is_985": "985",
        "is_211": "211",
        "is_double_first": "双一流",
    },
    "cutoffs": get_headers(*PROGRAMME_KEYS, "cutoff_score"),
    "ranks": {"score": "分数", "score_rank": "位次"},
    "pool": get_headers(*PROGRAMME_COLUMNS, "last_year_rank"),
}

# Data types of the numeric upload columns. All others, including codes, are read as strings.
UPLOAD_NUMBER_TYPES = {
    "seats": "int",
    "tuition": "int",
    "duration_years": "int",
    "cutoff_score": "int",
    "score": "int",
    "score_rank": "bigint",
}
