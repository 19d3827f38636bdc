"""Test models against NumPy, held-out data and injected faults."""

from collections import defaultdict
from math import isfinite
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows
from tests.odd_tables import MIDNIGHT
from wattmill.models import anomalies, forecast, profiles
from wattmill.models.k_means import k_means
from wattmill.models.linear import LinearModel
from wattmill.models.runtime import fit_runtime
from wattmill.plans.readings import loads, reading_day, reading_fault
from wattmill.schemas import PLUG_KEYS, READINGS_SCHEMA, TABLE_SCHEMAS
from wattmill.sources.tables import create_local_dataframe, read_table
from wattmill.sql import get_equivalent_sql


@pytest.mark.parametrize(
    "settings",
    [
        [(10, 2), (50, 5), (100, 10), (100, 2)],
        [(10, 1), (20, 2), (70, 7)],
        [(10, 2), (50, 5)],
        [(10, 3), (20, 3), (50, 3)],
        [(10, 2)],
    ],
    ids=[
        "independent",
        "collinear",
        "two settings",
        "constant reducers",
        "one setting",
    ],
)
def test_fit_runtime_matches_numpy_least_squares(spark, tmp_path, settings):
    rng = Random(2)
    rows = [(1, n, *rng.choice(settings), rng.uniform(5, 50)) for n in range(200)]
    failed_rows = [(1, 1, 7, 7, None), (1, 1, 10, 2, float("inf"))]
    trials = create_local_dataframe(
        spark, rows + failed_rows, TABLE_SCHEMAS["trials"]
    ).repartition(7)
    fitted_rows = fit_runtime(trials, f"{tmp_path}/model").collect()

    weights, *_ = np.linalg.lstsq(
        [(1, *row[2:4]) for row in rows], [row[4] for row in rows]
    )
    saved_model = LinearModel.load(spark, f"{tmp_path}/model")
    assert sorted(row[:2] for row in fitted_rows) == sorted(settings)
    for *setting, n, mean_time, predicted in fitted_rows:
        times = [row[4] for row in rows if list(row[2:4]) == setting]
        assert (n, mean_time) == (len(times), pytest.approx(np.mean(times)))
        for coefficients in (
            weights,
            [saved_model.intercept, *saved_model.slopes.values()],
        ):
            assert predicted == pytest.approx(
                np.dot(coefficients, [1, *setting]), rel=1e-10
            )


class TestForecast:
    def test_outperforms_baseline_on_held_out_hours(self, spark, sample_dir, tmp_path):
        readings = read_table(spark, sample_dir, "readings")
        result = forecast.forecast_loads(readings, f"{tmp_path}/model")
        held_out_sql = get_equivalent_sql("held_out_hours")
        assert_matches_sql(
            result.hours.drop("predicted_load"), held_out_sql, sample_dir
        )

        errors = [
            row.predicted_load - row.actual_load for row in result.hours.collect()
        ]
        assert result.model_error == pytest.approx(np.sqrt(np.mean(np.square(errors))))
        assert result.model_error < 0.85 * result.baseline_error

        features = forecast.build_hourly_features(readings, MIDNIGHT).filter(
            F.col("hour_start") >= MIDNIGHT
        )
        saved_model = LinearModel.load(spark, f"{tmp_path}/model")
        assert_same_rows(forecast.predict_loads(features, saved_model), result.hours)

    def test_does_not_leak_current_or_future_hour_readings(
        self, spark, odd_dir, tmp_path
    ):
        readings = read_table(spark, odd_dir, "readings")
        cutoff = MIDNIGHT + 30 * 3_600
        factor = F.when(F.col("timestamp") >= cutoff, 7).otherwise(1)
        perturbed_df = readings.withColumn("value", F.col("value") * factor)

        def forecast_until_cutoff(df, model_name):
            predictions = forecast.forecast_loads(df, f"{tmp_path}/{model_name}").hours
            return (
                predictions.filter(F.col("hour_start") <= cutoff)
                .drop("actual_load")
                .collect()
            )

        original = forecast_until_cutoff(readings, "original")
        assert original and all(isfinite(row.predicted_load) for row in original)
        assert_same_rows(forecast_until_cutoff(perturbed_df, "changed"), original)

    def test_next_hour_forecast_matches_backtest(self, spark, sample_dir, tmp_path):
        readings = read_table(spark, sample_dir, "readings")
        backtest_df = forecast.forecast_loads(readings, f"{tmp_path}/model").hours
        first_hour_df = backtest_df.filter(F.col("hour_start") == MIDNIGHT).drop(
            "actual_load"
        )
        saved_model = LinearModel.load(spark, f"{tmp_path}/model")
        next_hour_df = forecast.forecast_hour(readings, saved_model, MIDNIGHT)
        assert 0 < first_hour_df.count() <= next_hour_df.dropna().count()
        assert_same_rows(
            next_hour_df.join(first_hour_df, PLUG_KEYS, "left_semi"), first_hour_df
        )
        with pytest.raises(ValueError):
            forecast.forecast_hour(readings, saved_model, MIDNIGHT + 1)


class TestProfileClusters:
    def test_profiles_match_brute_force(self, spark, odd_dir):
        readings = read_table(spark, odd_dir, "readings")
        loads_by_plug = defaultdict(list)
        for *plug, timestamp, value in (
            loads(readings).select(*PLUG_KEYS, "timestamp", "value").collect()
        ):
            loads_by_plug[tuple(plug)].append((timestamp // 3_600 % 24, value))
        expected = []
        for plug, points in loads_by_plug.items():
            values = [value for _, value in points]
            hourly_means = [
                np.mean([v for h, v in points if h == hour] or values)
                for hour in range(24)
            ]
            if len(values) >= 24 and np.mean(values) > 1:
                expected.append(
                    (*plug, (hourly_means / np.linalg.norm(hourly_means)).tolist())
                )
        assert_same_rows(profiles.daily_profiles(readings), expected)

    def test_clusters_are_compact_and_centroids_are_saved(
        self, spark, sample_dir, tmp_path
    ):
        readings = read_table(spark, sample_dir, "readings")
        rows = profiles.cluster_profiles(readings, f"{tmp_path}/centres").collect()
        points = np.array([row.profile for row in rows])
        labels = np.array([row.cluster for row in rows])
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(6)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(rows)), labels]

        assert [row.distance for row in rows] == pytest.approx(assigned_distances)
        assert np.sum(assigned_distances**2) < 0.7 * np.sum(
            (points - points.mean(axis=0)) ** 2
        )
        assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
        expected = zip(range(6), np.bincount(labels).tolist(), centroids.tolist())
        assert_same_rows(spark.read.parquet(f"{tmp_path}/centres"), expected)

    def test_handles_fewer_distinct_profiles_than_clusters(self, spark, tmp_path):
        rows = [
            (0, hour * 3_600, 2.0**plug * (2 + (hour < 12) * (plug % 2)), 1, plug, 0, 0)
            for plug in range(4)
            for hour in range(24)
        ]
        clustered_df = profiles.cluster_profiles(
            create_local_dataframe(spark, rows, READINGS_SCHEMA), f"{tmp_path}/c"
        )
        plugs = sorted(clustered_df.collect())
        assert (
            plugs[0].cluster == plugs[2].cluster != plugs[1].cluster == plugs[3].cluster
        )
        assert [plug.distance for plug in plugs] == pytest.approx([0] * 4)

    def test_each_distinct_profile_gets_a_cluster_despite_duplicates(self, spark):
        profile = F.array(
            [(F.col("id") % 6 == hour // 4).cast("double") / 2 for hour in range(24)]
        )
        clustering = k_means(
            spark.range(3_600).withColumn("profile", profile), "profile", 6, 0
        )
        assert clustering.sizes == [600] * 6
        assert clustering.rows.agg(F.max("distance")).first()[0] == pytest.approx(0)


# Accepted anomaly causes for each single-day scenario. An empty set means it must not be flagged.
FAULTS = {
    "stuck on": {"load_level", "load_shape", "load_floor", "work_level"},
    "dead": {"load_level", "load_shape", "work_level"},
    "shifted": {"load_shape"},
    "frozen counter": {"work_level", "meter_gap"},
    "spike": {"load_peak"},
    "counter reset": set(),
    "half a day offline": set(),
}


def generate_faulty_week(plug, fault, rng):
    """Yield a week of synthetic readings for an evening-use appliance with a fault on day five."""
    counter, watts = 50.0, rng.uniform(50, 2_000)
    for step in range(7 * 96):
        active_fault = fault if step // 96 == 4 else None
        hour = step // 4 % 24
        is_on_by_fault = {"stuck on": True, "dead": False, "shifted": 3 <= hour < 9}
        load = (
            watts if is_on_by_fault.get(active_fault, 16 <= hour < 22) else 2
        ) * rng.uniform(0.8, 1.2)
        counter += 0 if active_fault == "frozen counter" else load / 4_000
        if active_fault == "counter reset" and step % 96 == 40:
            counter = 0.0
        if active_fault == "spike" and step % 96 == 40:
            load = 1e6
        if active_fault != "half a day offline" or hour >= 12:
            yield step, MIDNIGHT + step * 900, load, 1, plug, 0, 0
            yield step, MIDNIGHT + step * 900, counter, 0, plug, 0, 0


# Synthetic faults, as SQL expressions for the load and counter a plug reports for a full day.
INJECTED_FAULTS = {
    "dead load": ("0", "value"),
    "dead appliance": ("0", "counter"),
    "stuck on": ("running * (0.95 + id % 11 / 100)", "value"),
    "stuck reading": ("usual", "value"),
    "frozen counter": ("value", "counter"),
}


def inject_faults(readings):
    """Inject a one-day fault into about a third of the eligible plugs.

    A plug is eligible if it averages over 10 W and reports both measures on that day.
    """
    dated_df = readings.select("*", reading_day())
    load = F.when(F.col("property") == 1, F.col("value"))
    valid_df = dated_df.filter(reading_fault().isNull() & (F.col("value") < 3_000))
    plug_stats = valid_df.groupBy(PLUG_KEYS).agg(
        F.avg(load).alias("usual"), F.percentile(load, 0.97).alias("running")
    )
    daily_stats = valid_df.groupBy(*PLUG_KEYS, "day").agg(
        F.count(load).alias("n_loads"),
        F.count_if(load.isNull()).alias("n_counters"),
        F.min_by("value", F.when(load.isNull(), F.col("timestamp"))).alias("counter"),
    )
    hash_bucket = F.pmod(F.xxhash64(*PLUG_KEYS), 3 * len(INJECTED_FAULTS) * 7)
    fault_days = (
        daily_stats.join(plug_stats, PLUG_KEYS)
        .filter("usual > 10 and n_loads >= 12 and n_counters >= 12")
        .filter(F.weekday("day") == hash_bucket % 7)
        .withColumn(
            "fault", F.get(F.lit(list(INJECTED_FAULTS)), (hash_bucket / 7).cast("int"))
        )
        .dropna()
    )
    fault_exprs = (
        F.when(
            F.col("fault") == name,
            F.expr(f"if(property = 1, {load_sql}, {counter_sql})"),
        )
        for name, (load_sql, counter_sql) in INJECTED_FAULTS.items()
    )
    value = F.coalesce(*fault_exprs, "value").cast("float")
    injected_df = dated_df.join(fault_days, [*PLUG_KEYS, "day"], "left").withColumn(
        "value", value
    )
    return injected_df.select(readings.columns), fault_days.select(
        *PLUG_KEYS, "day", "fault"
    )


class TestAnomalies:
    def test_detects_injected_faults_without_false_positives(self, spark):
        rng = Random(4)
        fault_by_plug = dict(enumerate(list(FAULTS) * 5))
        rows = [
            row
            for plug, fault in fault_by_plug.items()
            for row in generate_faulty_week(plug, fault, rng)
        ]
        days = anomalies.score_days(
            create_local_dataframe(spark, rows, READINGS_SCHEMA)
        ).collect()
        flagged_days = [day for day in days if day.is_anomaly]
        assert len(days) == 7 * len(fault_by_plug)
        assert sorted((day.plug_id, day.day.day) for day in flagged_days) == [
            (plug, 14) for plug, fault in fault_by_plug.items() if FAULTS[fault]
        ]
        assert all(
            day.cause in FAULTS[fault_by_plug[day.plug_id]] for day in flagged_days
        )

    def test_detects_faults_injected_into_sample_readings(self, spark, data_root):
        # Evaluate on odd house IDs because the model's constants were tuned on the even ones.
        readings = read_table(spark, f"{data_root}/sf0.1", "readings").filter(
            "house_id % 2 = 1"
        )
        injected_df, fault_days = inject_faults(readings)
        days = anomalies.score_days(injected_df).join(
            fault_days, [*PLUG_KEYS, "day"], "left"
        )
        anomaly_rates = dict(
            days.groupBy("fault").agg(F.avg(F.col("is_anomaly").cast("int"))).collect()
        )
        assert anomaly_rates.pop(None) <= 0.02
        assert (
            anomaly_rates.keys() == INJECTED_FAULTS.keys()
            and min(anomaly_rates.values()) >= 0.9
        )

    def test_unset_clock_readings_are_excluded_from_scores_and_baselines(self, spark):
        rows = list(generate_faulty_week(0, "dead", Random(5)))
        unset_rows = [
            (0, timestamp, 900.0, 1, 0, 0, 0)
            for timestamp in range(0, 9 * 86_400, 3_600)
        ]
        with_unset_df, clean_df = (
            create_local_dataframe(spark, rows + extra, READINGS_SCHEMA)
            for extra in (unset_rows, [])
        )
        assert_same_rows(
            anomalies.score_days(with_unset_df), anomalies.score_days(clean_df)
        )

    def test_scores_are_finite_and_anomaly_rate_is_low(self, spark, any_dir):
        days = anomalies.plug_day_anomalies(spark, any_dir).collect()
        assert len({day[:4] for day in days}) == len(days)
        assert all(
            day.cause is None if day.score is None else isfinite(day.score)
            for day in days
        )
        assert sum(day.is_anomaly for day in days) < 0.1 * len(days)
