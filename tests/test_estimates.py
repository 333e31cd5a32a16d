"""Test that similarity search and approximate jobs stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from cutline.plans import advice, cutoffs, requests, schools
from tests import made_up, plain
from tests.comparison import assert_same_rows, get_reference_rows, collect_sorted_rows


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (requests.approx_active_students, "exact_active_students"),
        (advice.approx_school_audience, "exact_school_audience"),
    ],
)
def test_approx_distinct_students_within_tolerance(spark, data_dir, job, definition):
    exact = {row[:-1]: row[-1] for row in get_reference_rows(data_dir, definition)}
    estimates = collect_sorted_rows(job(spark, data_dir))
    assert [row[:-1] for row in estimates] == list(exact)
    for *group_key, estimate in estimates:
        assert estimate == pytest.approx(exact[tuple(group_key)], rel=0.05, abs=2)


def test_approx_cutoff_quantiles_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in made_up.read_rows(data_dir, "cutoff_scores"):
        if None not in (row["major_name"], row["cutoff_score"]):
            groups[row["exam_year"], row["track"], row["major_name"]].append(
                row["cutoff_score"]
            )
    for row in collect_sorted_rows(cutoffs.approx_cutoff_quantiles(spark, data_dir)):
        scores = groups.pop(row[:3])
        assert row[3] == len(scores)
        for quantile, value in zip((0.1, 0.5, 0.9), row[4:]):
            assert value in scores
            assert sum(score < value for score in scores) <= (quantile + 0.01) * len(
                scores
            )
            assert sum(score <= value for score in scores) >= (quantile - 0.01) * len(
                scores
            )
    assert not groups


def test_similar_schools(spark, sample_dir):
    exact = set(get_reference_rows(sample_dir, "exact_similar_schools"))
    actual = collect_sorted_rows(schools.similar_schools(spark, sample_dir))
    assert set(actual) <= exact
    assert len(set(actual)) == len(actual) >= 0.95 * len(exact) > 0
    assert all(pair in actual for pair in exact if pair[-1] == 1)


def test_name_suggestions(spark, data_dir):
    def read_school_names(table):
        rows = made_up.read_rows(data_dir, table)
        return [row["school_name"] for row in rows if row["school_name"] is not None]

    listed = set(read_school_names("school_listings"))
    expected = []
    for name, n_plans in Counter(
        map(plain.untagged, read_school_names("admission_plans"))
    ).items():
        distance, closest = min(
            (plain.edit_distance(name, other), other) for other in listed
        )
        if distance:
            suggestion = (closest, distance) if distance <= 2 else (None, None)
            expected.append((name, n_plans, *suggestion))
    assert_same_rows(schools.school_name_suggestions(spark, data_dir), expected)
