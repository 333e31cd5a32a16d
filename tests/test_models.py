"""Validate the models against brute-force results or held-out data, and check for data leakage."""

import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from cutline.models import hosted
from cutline.models.career_fit import career_fit_recommendations
from cutline.models.chance import admission_chance
from cutline.models.effects import school_major_effects
from cutline.models.forecast import cutoff_rank_forecast
from cutline.models.rank_estimates import missing_rank_estimates
from cutline.models.recommendations import major_recommendations
from cutline.models.segments import school_segments
from tests import made_up, plain
from tests.comparison import assert_same_rows, get_reference_rows, collect_sorted_rows


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_school_major_effects(spark, data_dir):
    pdf = pd.read_parquet(f"{data_dir}/cutoff_scores.parquet").dropna()
    scores_by_exam = pdf.groupby(["area_id", "exam_year", "track"]).cutoff_score
    residual, effect, effects = (
        pdf.cutoff_score - scores_by_exam.transform("mean"),
        0,
        {},
    )
    for factor in ["school", "major"] * 10:
        effect = (residual - effect).groupby(pdf[f"{factor}_name"]).transform("mean")
        effects[factor] = effect
    expected = [
        (factor, name, len(values), float(values.iloc[0] + pdf.cutoff_score.mean()))
        for factor, effect in effects.items()
        for name, values in effect.groupby(pdf[f"{factor}_name"])
    ]
    assert_same_rows(school_major_effects(spark, data_dir), expected)


def test_forecast_covers_every_ranked_programme(spark, data_dir):
    ranks = {
        (area_id, track, school, major, year): rank
        for area_id, year, track, school, major, rank in get_reference_rows(
            data_dir, "programme_ranks"
        )
    }
    latest_year = max(
        row["exam_year"] for row in made_up.read_rows(data_dir, "cutoff_scores")
    )
    expected = [
        (*programme, year + 1, rank, ranks.get((*programme, year + 1)))
        for (*programme, year), rank in ranks.items()
        if year + 1 >= latest_year
    ]
    forecast_df = cutoff_rank_forecast(spark, data_dir)
    assert_same_rows(forecast_df.drop("predicted_rank"), expected)
    assert np.isfinite(np.log(to_pandas(forecast_df).predicted_rank)).all()


def test_forecast_beats_last_year_baseline_without_leakage(spark, sample_dir, tmp_path):
    forecast_df = cutoff_rank_forecast(spark, sample_dir).where("target_year = 2023")
    log_ranks = np.log(to_pandas(forecast_df).filter(like="_rank").dropna())
    mae = log_ranks.sub(log_ranks.actual_rank, axis=0).abs().mean()
    assert mae.predicted_rank < 0.97 * mae.last_rank

    cutoffs = made_up.read_rows(sample_dir, "cutoff_scores")
    prior_years_dir = made_up.write_tables(
        tmp_path,
        cutoff_scores=[row for row in cutoffs if row["exam_year"] < 2023],
        score_ranks=made_up.read_rows(sample_dir, "score_ranks"),
    )
    backtest_df = cutoff_rank_forecast(spark, prior_years_dir).where(
        "target_year = 2023"
    )
    assert_same_rows(
        backtest_df.drop("actual_rank"),
        collect_sorted_rows(forecast_df.drop("actual_rank")),
    )


def test_rank_estimates_cover_every_pool_row(spark, awkward_dir):
    expected = []
    for row in made_up.read_rows(awkward_dir, "programme_pool"):
        rank = plain.number(row["last_year_rank"])
        split = (
            "missing" if (rank or 0) < 1 else "train" if row["pool_id"] % 5 else "test"
        )
        expected.append((row["pool_id"], split, rank))
    estimates_df = missing_rank_estimates(spark, awkward_dir)
    assert_same_rows(estimates_df.drop("estimated_rank"), expected)
    assert (
        to_pandas(estimates_df)
        .estimated_rank.between(1, np.inf, inclusive="left")
        .all()
    )


def test_rank_estimates_beat_baseline_without_leakage(spark, sample_dir, tmp_path):
    estimates_df = missing_rank_estimates(spark, sample_dir)
    splits = dict(list(to_pandas(estimates_df).groupby("split")))
    y_true = np.log(splits["test"].pool_rank)
    baseline_mae = (y_true - np.log(splits["train"].pool_rank).mean()).abs().mean()
    assert (
        y_true - np.log(splits["test"].estimated_rank)
    ).abs().mean() < 0.4 * baseline_mae

    pool = made_up.read_rows(sample_dir, "programme_pool")
    pool = [
        row if row["pool_id"] % 5 else {**row, "last_year_rank": "7"} for row in pool
    ]
    relabelled_df = missing_rank_estimates(
        spark, made_up.write_tables(tmp_path, programme_pool=pool)
    )
    columns = ["pool_id", "estimated_rank"]
    assert_same_rows(
        relabelled_df.select(columns), collect_sorted_rows(estimates_df.select(columns))
    )


def test_admission_chance_covers_every_choice(spark, awkward_dir):
    predictions = to_pandas(admission_chance(spark, awkward_dir))
    assert sorted(predictions.choice_id) == list(range(400))
    assert predictions.chance.between(0, 1).all()
    assert (predictions.reached.isna() == (predictions.split == "unknown")).all()


def test_admission_chance_beats_baseline_without_leakage(spark, sample_dir, tmp_path):
    predictions_df = admission_chance(spark, sample_dir)
    splits = dict(list(to_pandas(predictions_df).groupby("split")))
    y_true = splits["test"].reached.astype(float)
    baseline_brier = ((y_true - splits["train"].reached.mean()) ** 2).mean()
    assert ((y_true - splits["test"].chance) ** 2).mean() < 0.75 * baseline_brier

    choices = made_up.read_rows(sample_dir, "filed_choices")
    relabelled_dir = made_up.write_tables(
        tmp_path,
        filed_choices=[
            c if c["student_id"] % 5 else c | {"reached": True} for c in choices
        ],
        programme_pool=made_up.read_rows(sample_dir, "programme_pool"),
    )
    relabelled_df = admission_chance(spark, relabelled_dir)
    columns = ["choice_id", "chance"]
    assert_same_rows(
        relabelled_df.select(columns),
        collect_sorted_rows(predictions_df.select(columns)),
    )


def split_known_and_held_out_majors(data_dir):
    known, held_out = {}, {}
    for student, entries in plain.read_choice_lists(data_dir).items():
        names = [entry.get("major_name") for entry in entries]
        if majors := [name for name in dict.fromkeys(names) if name is not None]:
            held_out[student] = majors.pop() if len(majors) >= 3 else None
            known[student] = set(majors)
    return known, held_out


def test_recommendations_are_complete_and_exclude_known_majors(spark, data_dir):
    known, held_out = split_known_and_held_out_majors(data_dir)
    recommendations = dict(
        list(to_pandas(major_recommendations(spark, data_dir)).groupby("student_id"))
    )
    assert recommendations.keys() == known.keys()
    all_majors = set().union(*known.values())
    for student, rows in recommendations.items():
        candidates = all_majors - known[student]
        assert sorted(rows.list_pos) == list(range(1, min(10, len(candidates)) + 1))
        assert rows.major_name.is_unique and set(rows.major_name) <= candidates
        assert set(rows.hidden_major) == {held_out[student]}


def test_recommendation_hit_rate_beats_popularity_baseline(spark, sample_dir):
    known, held_out = split_known_and_held_out_majors(sample_dir)
    counts = Counter(major for majors in known.values() for major in majors)
    popular = sorted(counts, key=lambda major: (-counts[major], major))
    baseline_hits = sum(
        held_out[student]
        in [major for major in popular if major not in known_majors][:10]
        for student, known_majors in known.items()
    )
    hits = (
        major_recommendations(spark, sample_dir)
        .where("major_name = hidden_major")
        .count()
    )
    assert hits > 2 * baseline_hits


def test_held_out_major_does_not_leak_into_recommendations(
    spark, awkward_dir, tmp_path
):
    def get_recommendations(last_pool_id):
        students = [
            s
            for s, major in split_known_and_held_out_majors(awkward_dir)[1].items()
            if major
        ]
        last_choice = {"choice_no": 99, "pool_id": last_pool_id}
        extra_choices = [
            dict(last_choice, choice_id=1000 + student, student_id=student)
            for student in students
        ]
        extra_programmes = [
            {"pool_id": 1000, "major_name": "甲学"},
            {"pool_id": 1001, "major_name": "乙学"},
        ]
        data_dir = made_up.write_tables(
            tmp_path / str(last_pool_id),
            filed_choices=made_up.read_rows(awkward_dir, "filed_choices")
            + extra_choices,
            programme_pool=made_up.read_rows(awkward_dir, "programme_pool")
            + extra_programmes,
        )
        return collect_sorted_rows(
            major_recommendations(spark, data_dir).drop("hidden_major")
        )

    assert get_recommendations(1000) == get_recommendations(1001)


def test_career_fit_uses_interests_and_surveys_when_available(spark, tmp_path):
    majors = {
        "计算机工程": "500",
        "土木工程": "500",
        "临床医学": "500",
        "哲学": "500",
        "法学": "100",
    }
    market = {"area_id": 1, "track": "physics", "subject_group": "理"}
    band = {
        "student_rank": 500,
        "rank_lo": 1,
        "rank_hi": 900,
        "submitted_at": made_up.START,
    }
    data_dir = made_up.write_tables(
        tmp_path,
        programme_pool=[
            dict(market, major_name=name, last_year_rank=rank)
            for name, rank in majors.items()
        ],
        student_requests=[dict(market, **band, request_id=1, student_id=7)],
    )
    no_profile_df = career_fit_recommendations(spark, data_dir).select(
        "interest", "aptitude", "is_filed"
    )
    assert_same_rows(no_profile_df, [(None, None, False)] * 5)

    made_up.write_tables(
        tmp_path,
        student_profiles=[{"student_id": 7, "interests": ["我喜欢计算机"]}],
        graduate_surveys=[{"major_name": "临床医学", "graduates": 100, "employed": 98}],
    )
    recommendations_df = career_fit_recommendations(spark, data_dir)
    ranking = [row.major_name for row in recommendations_df.sort("list_pos").collect()]
    assert ranking == ["计算机工程", "临床医学", "哲学", "土木工程", "法学"]


def test_career_fit_hit_rate_beats_prospects_baseline(spark, sample_dir, tmp_path):
    _, held_out = split_known_and_held_out_majors(sample_dir)
    choice_lists = plain.read_choice_lists(sample_dir)
    train_choices = [
        e
        for s, entries in choice_lists.items()
        for e in entries
        if e.get("major_name") != held_out.get(s)
    ]
    table_names = [
        "programme_pool",
        "student_requests",
        "student_profiles",
        "graduate_surveys",
    ]
    tables = {name: made_up.read_rows(sample_dir, name) for name in table_names}
    data_dir = made_up.write_tables(tmp_path, filed_choices=train_choices, **tables)
    recommendations = to_pandas(
        career_fit_recommendations(spark, data_dir, k=1000).where("NOT is_filed")
    )

    def count_hits(score_col):
        ranked = recommendations.sort_values([score_col, "major_name"], ascending=False)
        top_k = ranked.groupby("student_id").head(3)
        return (top_k.major_name == top_k.student_id.map(held_out)).sum()

    assert count_hits("fit") > count_hits("prospects")


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    schools = (
        to_pandas(school_segments(spark, sample_dir))
        .set_index("school_code")
        .sort_index()
    )
    pool = pd.read_parquet(f"{sample_dir}/programme_pool.parquet")
    pool["rank"] = pool.last_year_rank.map(plain.number)
    pool = pool.query("rank >= 1 and tuition > 0")
    columns = [np.log(pool["rank"]), np.log(pool.tuition), pool.track == "physics"]
    features = pd.concat(columns, axis=1).groupby(pool.school_code).mean()
    np.testing.assert_allclose(schools.drop(columns="segment"), features)

    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(schools.segment).transform("mean")
    assert set(schools.segment) == set(range(6))
    assert (residuals**2).sum().sum() < 0.4 * (scaled**2).sum().sum()


@pytest.mark.parametrize("ranks", [["9", "9", "9"], ["9", "9", "500"]])
def test_identical_schools_share_segment_on_small_input(spark, tmp_path, ranks):
    pool = [
        {
            "school_code": code,
            "track": "physics",
            "tuition": 5000,
            "last_year_rank": rank,
        }
        for code, rank in zip("abc", ranks)
    ]
    rows = collect_sorted_rows(
        school_segments(spark, made_up.write_tables(tmp_path, programme_pool=pool))
    )
    assert rows[0][-1] == rows[1][-1]
    assert len({row[-1] for row in rows}) == len(set(ranks))


def test_batch_scoring_sends_token_and_retries_without_duplicates(spark, awkward_dir):
    request_bodies = []

    # The token is a dummy value for this test.
    def score_with_batch_size(body, token):
        assert token == "not-a-secret"
        request_bodies.append(body)
        if len(request_bodies) == 2 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up outage")
        records = json.loads(body)["data"]
        return json.dumps([len(records)] * len(records))

    options = {
        "scorer": score_with_batch_size,
        "token": "not-a-secret",
        "batch_size": 7,
    }
    scores = to_pandas(hosted.batch_scoring(spark, awkward_dir, **options))
    assert sorted(scores.request_id) == list(range(150))
    assert scores.model_score.max() == 7


def test_batch_scoring_raises_on_too_few_scores(spark, awkward_dir):
    with pytest.raises(PythonException, match="one by one"):
        hosted.batch_scoring(
            spark, awkward_dir, scorer=lambda body, token: "[1]"
        ).collect()


def test_remote_analysis_stores_raw_responses_and_isolates_failures(spark, tmp_path):
    responses = {1: '{"p":0.10,"q":1E2}', 2: " not JSON\n"}

    def fake_scorer(body, token):
        return responses[json.loads(body)["data"][0]["student_rank"]]

    market = {
        "area_id": 1,
        "track": "physics",
        "subject_group": "理",
        "rank_lo": 1,
        "rank_hi": 9,
    }
    requests = [
        dict(market, request_id=n, student_id=n, student_rank=n) for n in (1, 2, 3)
    ]
    pool = [dict(market, pool_id=1, last_year_rank="5")]
    data_dir = made_up.write_tables(
        tmp_path, programme_pool=pool, student_requests=requests
    )
    result_df = hosted.remote_model_analysis(spark, data_dir, scorer=fake_scorer)
    expected = [
        (1, responses[1], None),
        (2, responses[2], None),
        (3, None, "KeyError: 3"),
    ]
    assert_same_rows(result_df.select("student_id", "reply", "error"), expected)
