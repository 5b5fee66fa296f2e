"""Tests that evaluate models on held-out data and compare nearest-neighbour search with brute force."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from glucolake.errors import NoInputError
from glucolake.models import day_clusters, forecast, hypo_risk, meals
from glucolake.models.linear import LinearModel, area_under_roc
from glucolake.operators import neighbours, typed
from glucolake.queries import learning, learning_sql
from glucolake.queries.inputs import load_history, load_readings
from glucolake.queries.learning import CUTOFF
from glucolake.storage.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    final_plan,
    record,
    sql_result,
    table,
    collect_sorted_tuples,
)

EVENT = ("subject_id", "device", "dt")


def exact_neighbours(profiles: dict[int, list[float]], k: int = 5) -> list[tuple]:
    rows = []
    for subject, profile in sorted(profiles.items()):
        candidates = sorted(
            (np.linalg.norm(np.subtract(profile, other_profile)), other)
            for other, other_profile in profiles.items()
        )
        nearest = [
            (other, distance) for distance, other in candidates if other != subject
        ][:k]
        rows += [(subject, rank, *pair) for rank, pair in enumerate(nearest, start=1)]
    return rows


@pytest.mark.parametrize("n_subjects", [0, 3, 150])
def test_single_leaf_search_is_exact_with_duplicates_and_ties(spark, n_subjects):
    vectors = (
        np.random.default_rng(1).integers(0, 5, size=(n_subjects, 4)).astype(float)
    )
    vectors[::3] = 2.0
    profiles = {2**60 + n: vector for n, vector in enumerate(vectors.tolist())}
    profiles_df = spark.createDataFrame(
        list(profiles.items()), "subject_id bigint, profile array<double>"
    )
    assert collect_sorted_tuples(
        neighbours.find_nearest_profiles(profiles_df).neighbours
    ) == exact_neighbours(profiles)


def test_small_leaf_size_returns_five_neighbours_per_subject(spark):
    profiles = dict(enumerate(np.random.default_rng(1).random((20, 3)).tolist()))
    profiles_df = spark.createDataFrame(
        list(profiles.items()), "subject_id bigint, profile array<double>"
    )
    neighbours_df = neighbours.find_nearest_profiles(
        profiles_df, leaf_rows=3
    ).neighbours
    assert collect_sorted_tuples(neighbours_df.drop("distance")) == [
        row[:3] for row in exact_neighbours(profiles)
    ]


def test_comparisons_per_subject_stay_roughly_constant_at_10x_scale(spark):
    # Synthetic profiles: a baseline level, three daily harmonics and noise.
    rng = np.random.default_rng(3)
    angles = np.linspace(0, 2 * np.pi, 48)
    basis = np.array(
        [
            30 + 0 * angles,
            *(
                12 / n * trig_fn(n * angles)
                for n in (1, 2, 3)
                for trig_fn in (np.sin, np.cos)
            ),
        ]
    )
    tree_counts = []
    for n_subjects in (3_000, 30_000):
        vectors = (
            140
            + rng.normal(size=(n_subjects, 7)) @ basis
            + rng.normal(size=(n_subjects, 48))
        )
        profiles_df = spark.createDataFrame(
            pa.table({"subject_id": np.arange(n_subjects), "profile": list(vectors)})
        )
        result = neighbours.find_nearest_profiles(profiles_df)
        actual = collect_sorted_tuples(
            result.neighbours.where("subject_id < 100"), "subject_id", "distance"
        )
        kth_distances = [
            np.sort(np.linalg.norm(vectors - vector, axis=1))[5]
            for vector in vectors[:100]
        ]
        assert (
            len(actual) == 500
            and np.mean([distance <= kth_distances[n] + 1e-9 for n, distance in actual])
            >= 0.9
        )
        tree_counts.append(result.n_trees)
    assert tree_counts[1] <= 1.5 * tree_counts[0]


def test_default_neighbour_search_has_high_recall(spark, sample_dir):
    profiles = dict(
        row.values()
        for row in sql_result(sample_dir, learning_sql.MEDIAN_PROFILES).to_pylist()
    )
    expected = exact_neighbours(profiles)
    actual = collect_sorted_tuples(learning.similar_profiles(spark, sample_dir))
    kth_distances = {subject: distance for subject, _, _, distance in expected}
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for subject, _, neighbour, distance in actual:
        assert distance == pytest.approx(
            np.linalg.norm(np.subtract(profiles[subject], profiles[neighbour]))
        )
    assert (
        np.mean(
            [
                distance <= kth_distances[subject] + 1e-9
                for subject, _, _, distance in actual
            ]
        )
        >= 0.95
    )


def test_day_clustering_beats_mean_quartile_baseline(spark, sample_dir, tmp_path):
    clustered_df = day_clusters.cluster_days(
        day_clusters.day_profiles(load_readings(spark, sample_dir)), str(tmp_path)
    )
    assert_same_rows(
        clustered_df.drop("cluster", "distance"),
        sql_result(sample_dir, learning_sql.COMPLETE_DAYS),
    )
    clustered_pdf = clustered_df.toPandas()
    profiles = np.stack(clustered_pdf["profile"])
    centroids = np.array(
        [
            profiles[clustered_pdf["cluster"] == cluster].mean(axis=0)
            for cluster in range(4)
        ]
    )
    assert list(centroids.mean(axis=1)) == sorted(centroids.mean(axis=1))
    assert np.allclose(
        clustered_pdf["distance"],
        np.linalg.norm(profiles - centroids[clustered_pdf["cluster"]], axis=1),
    )
    _, saved_centroids, converged = zip(
        *collect_sorted_tuples(VersionedTable(spark, str(tmp_path)).read())
    )
    assert np.allclose(saved_centroids, centroids) and all(converged)
    quartiles = np.array_split(profiles[np.argsort(profiles.mean(axis=1))], 4)
    assert (clustered_pdf["distance"] ** 2).sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quartiles
    )


@pytest.mark.parametrize(
    ("levels", "n_clusters"),
    [([], 0), ([100] * 9, 1), ([100] * 30 + [150, 200, 300], 4)],
)
def test_day_clustering_handles_empty_input_and_duplicate_profiles(
    spark, tmp_path, levels, n_clusters
):
    rows = [
        (subject, "", CUTOFF, [float(level)] * 8)
        for subject, level in enumerate(levels)
    ]
    days_df = spark.createDataFrame(
        rows, "subject_id bigint, device string, day date, profile array<double>"
    )
    assignments = day_clusters.cluster_days(days_df, str(tmp_path)).collect()
    assert len(assignments) == len(levels) and {
        row.cluster for row in assignments
    } == set(range(n_clusters))
    assert all(row.distance == 0 for row in assignments)


def test_forecast_beats_persistence_baseline(spark, sample_dir, tmp_path):
    readings_df = load_readings(spark, sample_dir)
    scored_df = forecast.train_and_score(readings_df, CUTOFF, str(tmp_path))
    scored_pdf = scored_df.toPandas()
    model = LinearModel.load(spark, str(tmp_path))
    rmse, baseline_rmse = (
        np.sqrt(((scored_pdf[name] - scored_pdf["actual_sg"]) ** 2).mean())
        for name in ("predicted_sg", "sg")
    )
    assert (
        rmse <= 0.9 * baseline_rmse
        and scored_pdf["predicted_sg"].between(40, 400).all()
    )
    assert model.metrics == pytest.approx(
        {"rmse": rmse, "baseline_rmse": baseline_rmse}
    )

    # Check for look-ahead leakage: the saved model must give the same forecasts without later readings.
    as_of_filter = F.col("dt") <= F.lit(str(scored_pdf["dt"].median())).cast(
        "timestamp_ntz"
    )
    rescored_df = forecast.forecast(readings_df.where(as_of_filter), model).join(
        scored_df, ["subject_id", "device", "dt"], "left_semi"
    )
    assert_same_rows(rescored_df, scored_df.where(as_of_filter).drop("actual_sg"))


def test_hypo_risk_predicts_upcoming_hypoglycaemia(spark, sample_dir, tmp_path):
    readings_df = load_readings(spark, sample_dir)
    scored_df = hypo_risk.train_and_score(readings_df, CUTOFF, str(tmp_path))
    scored_pdf = scored_df.toPandas()
    model = LinearModel.load(spark, str(tmp_path))
    labels = scored_pdf["goes_low"]
    auc = (scored_pdf["risk"].rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert auc >= 0.85 and scored_pdf["risk"].between(0, 1).all()
    assert (
        model.metrics["area_under_roc"] == pytest.approx(auc, abs=1e-9)
        and model.converged
    )

    as_of_filter = F.col("dt") <= F.lit(str(scored_pdf["dt"].median())).cast(
        "timestamp_ntz"
    )
    rescored_df = hypo_risk.risk(readings_df.where(as_of_filter), model).join(
        scored_df, ["subject_id", "device", "dt"], "left_semi"
    )
    assert_same_rows(rescored_df, scored_df.where(as_of_filter).drop("goes_low"))


def test_scored_examples_match_reference_sql(spark, awkward_dir):
    forecasts_df = learning.glucose_forecast(spark, awkward_dir)
    risks_df = learning.hypo_risk(spark, awkward_dir)
    assert_same_rows(
        forecasts_df.dropna().drop("predicted_sg"),
        sql_result(awkward_dir, learning_sql.FORECAST_EXAMPLES),
    )
    assert_same_rows(
        risks_df.dropna().drop("risk"),
        sql_result(awkward_dir, learning_sql.RISK_EXAMPLES),
    )


def test_training_excludes_labels_after_cutoff(spark, tmp_path):
    start = datetime(2026, 1, 31, 23, 30)
    history_df = table(
        spark,
        "history_rows",
        [record(start + timedelta(minutes=15 * n), 100 + 20 * n) for n in range(12)],
    )
    forecasts = forecast.train_and_score(
        typed.get_valid_readings(history_df), CUTOFF, str(tmp_path)
    ).collect()
    assert forecasts and all(row.predicted_sg == row.sg for row in forecasts)
    assert set(
        collect_sorted_tuples(
            hypo_risk.train_and_score(
                typed.get_valid_readings(history_df), CUTOFF, str(tmp_path)
            ),
            "risk",
        )
    ) == {(0.5,)}
    with pytest.raises(NoInputError, match="cannot be learned"):
        meals.train_and_flag(typed.get_observations(history_df), CUTOFF, str(tmp_path))


def event_match_rate(events: list[tuple], reference_events: list[tuple]) -> float:
    """Return the fraction of (subject, device, time) events with a matching reference event within 45 minutes."""
    times_by_key = {}
    for subject, device, dt in reference_events:
        times_by_key.setdefault((subject, device), []).append(dt)
    deltas_per_event = (
        [abs(dt - ref_dt) for ref_dt in times_by_key.get((subject, device), [])]
        for subject, device, dt in events
    )
    return np.mean(
        [
            min(deltas, default=timedelta.max) <= timedelta(minutes=45)
            for deltas in deltas_per_event
        ]
    )


def test_detects_meals_when_boluses_are_masked(spark, sample_dir, tmp_path):
    observations_df = typed.get_observations(load_history(spark, sample_dir))
    is_holdout = F.col("dt").cast("date") >= CUTOFF
    masked_df = observations_df.withColumn("bolus", F.when(~is_holdout, F.col("bolus")))
    flags = collect_sorted_tuples(
        meals.train_and_flag(masked_df, CUTOFF, str(tmp_path)), *EVENT
    )
    # A quarter of the sample's meals have too few surrounding readings to be detected, which limits recall.
    assert (
        event_match_rate(
            collect_sorted_tuples(
                observations_df.where(is_holdout).where("bolus > 0 and carb > 0"),
                *EVENT,
            ),
            flags,
        )
        >= 0.55
    )
    assert (
        event_match_rate(
            flags, collect_sorted_tuples(masked_df.where("bolus > 0"), *EVENT)
        )
        == 0
    )
    assert LinearModel.load(spark, str(tmp_path)).metrics["n_without_curve"] > 0


@pytest.mark.parametrize(("sensitivity", "precision"), [(0.7, 0.6), (0.6, 0.7)])
def test_meal_flags_meet_precision_threshold_on_diary_days(
    spark, sample_dir, tmp_path, sensitivity, precision
):
    diary_df = spark.read.parquet(f"{sample_dir}/meal_diary.parquet").dropna()
    logged_meals = collect_sorted_tuples(
        diary_df, "subject_id", "device_serial", "eaten_at"
    )
    diary_days = {
        (subject, device, time.date()) for subject, device, time in logged_meals
    }
    observations_df = typed.get_observations(load_history(spark, sample_dir))
    flags = collect_sorted_tuples(
        meals.train_and_flag(observations_df, None, str(tmp_path), sensitivity), *EVENT
    )
    diary_day_flags = [
        flag for flag in flags if (*flag[:2], flag[2].date()) in diary_days
    ]
    assert (
        len(diary_day_flags) >= 50
        and event_match_rate(diary_day_flags, logged_meals) >= precision
    )


def test_meal_flags_match_ground_truth_missed_boluses(spark, tmp_path):
    # Synthetic glucose curves: three meals a day plus noise, with no bolus for every fifth meal.
    rng = np.random.default_rng(2)
    start = datetime(2027, 5, 2)
    minutes = np.arange(0, 60 * 1440, 15)
    meal_minutes = [
        day * 1440 + hour * 60 + int(rng.integers(-60, 60))
        for day in range(60)
        for hour in (7, 12, 19)
    ]
    hours_since_meal = np.maximum(minutes[:, None] - np.array(meal_minutes), 0) / 60
    curve = 110 + (
        rng.uniform(50, 90, len(meal_minutes))
        * hours_since_meal
        * np.exp(1 - hours_since_meal)
    ).sum(axis=1)
    noisy_curve = curve + rng.normal(0, 5, len(curve))
    rows = [
        record(start + timedelta(minutes=int(minute)), round(sg))
        for minute, sg in zip(minutes, noisy_curve)
    ]
    meal_times = [start + timedelta(minutes=minute) for minute in meal_minutes]
    rows += [
        record(time, bolus=4, carb_text="50")
        for n, time in enumerate(meal_times)
        if n % 5
    ]

    flagged_df = meals.train_and_flag(
        typed.get_observations(table(spark, "history_rows", rows)), None, str(tmp_path)
    )
    flags = collect_sorted_tuples(flagged_df, *EVENT)
    missed_boluses = [(1, "", time) for time in meal_times[::5]]
    assert (
        event_match_rate(flags, missed_boluses) >= 0.9
        and event_match_rate(missed_boluses, flags) >= 0.55
    )
    assert LinearModel.load(spark, str(tmp_path)).metrics["area_under_roc"] >= 0.9


def test_risk_examples_sort_each_series_once(spark, small_dir):
    assert (
        final_plan(hypo_risk.build_examples(load_readings(spark, small_dir))).count(
            " Sort ["
        )
        == 1
    )


def test_area_under_roc_matches_pairwise_definition_with_ties(spark):
    rng = np.random.default_rng(1)
    scores = np.concatenate([rng.random(300).round(1), 0.5 + rng.random(300) / 1000])
    labels = rng.random(600) < scores
    scored_df = spark.createDataFrame(pa.table({"score": scores, "outcome": labels}))
    expected = (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2
    assert area_under_roc(scored_df, F.col("score"), F.col("outcome")) == pytest.approx(
        expected, abs=1e-12
    )
    assert (
        area_under_roc(scored_df.where("outcome"), F.col("score"), F.col("outcome"))
        is None
    )


def test_meal_curves_fill_gaps_from_neighbouring_rows_without_range_frames(spark):
    readings = {"05 23:30": 100, "06 00:00": 120, "06 00:15": 130, "06 01:15": 170}
    rows = [
        record(f"2026/01/{day_time}:00", value) for day_time, value in readings.items()
    ]
    rows.append(record("2026/01/05 23:00:00", bolus=2))
    steps_df = meals.build_quarter_hour_steps(
        typed.get_observations(table(spark, "history_rows", rows))
    )
    curve_columns = (
        "before_2",
        "before_1",
        "after_1",
        "after_2",
        "after_3",
        "after_4",
        "after_6",
    )
    assert collect_sorted_tuples(steps_df.where("sg = 120"), *curve_columns) == [
        (100, 110, 130, 130, None, 170, 170)
    ]
    assert collect_sorted_tuples(steps_df.where("sg > 0"), "sg", "covered") == [
        (100, True),
        (120, True),
        (130, False),
        (170, False),
    ]
    assert "RangeFrame" not in final_plan(steps_df)
