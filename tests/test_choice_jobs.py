from collections import Counter, defaultdict

import pytest

from cutline.plans import choices
from cutline.sizing import HOT_KEY_ROWS_CONF
from tests import made_up, plain
from tests.comparison import assert_same_rows


def reference_seat_allocation(data_dir):
    choice_lists = plain.read_choice_lists(data_dir)
    filled = Counter()
    ranks = {
        student: min(
            (r for e in entries if (r := e["student_rank"] or 0) > 0), default=0
        )
        for student, entries in choice_lists.items()
    }
    for rank, student in sorted((rank, student) for student, rank in ranks.items()):
        available = [
            e
            for e in choice_lists[student]
            if rank and filled[e["pool_id"]] < (e.get("seats") or 0)
        ]
        seat = (
            (available[0]["pool_id"], available[0]["choice_no"])
            if available
            else (None, None)
        )
        filled[seat[0]] += 1
        yield student, rank or None, *seat


def test_seat_allocation(spark, data_dir):
    assert_same_rows(
        choices.seat_allocation(spark, data_dir), reference_seat_allocation(data_dir)
    )


def test_seat_allocation_on_large_input_path(spark, awkward_dir, as_if_large):
    assert_same_rows(
        choices.seat_allocation(spark, awkward_dir),
        reference_seat_allocation(awkward_dir),
    )


def test_seat_allocation_with_cascading_displacements(spark, tmp_path, settings):
    settings(HOT_KEY_ROWS_CONF, "50")
    preferences = [
        (student, max(student - offset, 1))
        for student in range(1, 61)
        for offset in (1, 0)
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        programme_pool=[
            {"pool_id": i, "area_id": i % 3, "seats": 1} for i in range(61)
        ],
        filed_choices=[
            dict(
                choice_id=i, choice_no=1, student_id=s, student_rank=s, pool_id=pool_id
            )
            for i, (s, pool_id) in enumerate(preferences)
        ],
    )
    assert_same_rows(
        choices.seat_allocation(spark, data_dir), [(s, s, s, 1) for s in range(1, 61)]
    )


def test_projected_cutoffs(spark, awkward_dir):
    ranks_by_pool = defaultdict(list)
    for _, rank, pool_id, _ in reference_seat_allocation(awkward_dir):
        ranks_by_pool[pool_id].append(rank)
    expected = []
    for row in made_up.read_rows(awkward_dir, "programme_pool"):
        ranks = ranks_by_pool[row["pool_id"]]
        projected = max(ranks, default=None) if len(ranks) == row["seats"] else None
        passthrough = [row[name] for name in ("pool_id", "area_id", "track", "seats")]
        expected.append(
            (*passthrough, len(ranks), plain.number(row["last_year_rank"]), projected)
        )
    assert_same_rows(choices.projected_cutoffs(spark, awkward_dir), expected)


def reference_pagerank(data_dir):
    school_lists = [
        [
            entry["school_code"]
            for entry in entries
            if entry.get("school_code") is not None
        ]
        for entries in plain.read_choice_lists(data_dir).values()
    ]
    edges = [
        edge
        for codes in school_lists
        for edge in zip(codes[1:], codes)
        if edge[0] != edge[1]
    ]
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    schools = {code for codes in school_lists for code in codes}
    scores = dict.fromkeys(schools, 1 / len(schools))
    for _ in range(20):
        dangling_mass = sum(
            score for school, score in scores.items() if not out_degree[school]
        )
        contributions = dict.fromkeys(schools, dangling_mass / len(schools))
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            school: 0.15 / len(schools) + 0.85 * contributions[school]
            for school in schools
        }
    return [(school, in_degree[school], score) for school, score in scores.items()]


@pytest.mark.parametrize(
    "uses", [["sample_dir"], ["as_if_large", "awkward_dir"]], ids="+".join
)
def test_preference_scores(spark, request, uses):
    data_dir = [request.getfixturevalue(name) for name in uses][-1]
    assert_same_rows(
        choices.school_preference_scores(spark, data_dir), reference_pagerank(data_dir)
    )
