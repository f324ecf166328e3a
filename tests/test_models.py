"""Tests that evaluate the models on held-out data and on small cases with known results."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoptally.models.cart_purchase import score_carts
from shoptally.models.forecast import forecast_days
from shoptally.models.recommendations import POPULARITY_WEIGHT, SHRINKAGE, recommend
from shoptally.models.run_time import predict_latest_runs
from shoptally.models.segments import ACTIVITY_EVENT_TYPES, segment_users
from shoptally.models.unusual_users import score_users
from shoptally.plans import models
from shoptally.plans.models import LAST_QUARTER
from shoptally.plans.shared_sql import (
    PRODUCT_EVENTS,
    dimension_rollups_sql,
    with_event_time_sql,
)
from shoptally.schemas import PARALLELISM_SETTING
from shoptally.session import using_settings
from shoptally.sources.tables import read_table
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_rows_equal,
    event_time_at,
    connect_duckdb,
    make_event,
    make_df,
    collect_tuples,
)

MET_SQL = f"(SELECT DISTINCT user_id, product_id FROM {PRODUCT_EVENTS} WHERE t < '{LAST_QUARTER}')"


def products_by_user(rows) -> dict[int, set[int]]:
    grouped = {}
    for user, product in rows:
        grouped.setdefault(user, set()).add(product)
    return grouped


class TestSegments:
    @pytest.mark.parametrize("tables", ["tiny_dir", "small_dir", "large_dir"])
    def test_produces_five_compact_clusters(self, spark, request, tables):
        users = models.user_segments(spark, request.getfixturevalue(tables)).toPandas()
        features = np.log1p(users[list(ACTIVITY_EVENT_TYPES)])
        centroids = features.groupby(users.segment).mean()
        sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(users)), users.segment - 1]

        assert list(centroids.index) == [1, 2, 3, 4, 5]
        assert users.groupby(list(ACTIVITY_EVENT_TYPES)).segment.nunique().max() == 1
        assert (
            np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.97
        )
        assert (
            assigned_sq_distances.sum()
            <= 0.28 * ((features - features.mean()) ** 2).values.sum()
        )

    @pytest.mark.parametrize("kinds", [1, 2, 5, 6])
    def test_assigns_segments_to_rare_feature_vectors(self, spark, kinds):
        common = [make_event(user_id=user) for user in range(100, 3100)]
        rare = [
            make_event(user_id=user)
            for user in range(2, kinds + 1)
            for _ in range(user)
        ]
        users = segment_users(
            make_df(spark, [*common, *rare, make_event(user_id=None)])
        ).toPandas()
        assert len(users) == 3000 + kinds - 1
        assert set(users.segment) == set(range(1, min(kinds, 5) + 1))


class TestCartPurchase:
    def test_roc_auc_meets_threshold(self, spark, large_dir):
        carts = models.cart_purchase_model(spark, large_dir).toPandas()
        positives = carts.purchased.sum()
        negatives = (~carts.purchased).sum()
        u_statistic = (
            carts.score.rank()[carts.purchased].sum() - positives * (positives + 1) / 2
        )
        assert carts.score.between(0, 1).all()
        assert u_statistic / (positives * negatives) >= 0.62

    def test_labels_and_scores_every_held_out_cart(self, spark, awkward_dir):
        expected_sql = f"""
            WITH events AS {PRODUCT_EVENTS}
            SELECT DISTINCT user_id, product_id, t, EXISTS (
                SELECT 1 FROM events p
                WHERE p.event_type = 'purchase' AND p.user_id = c.user_id
                  AND p.product_id = c.product_id AND p.t BETWEEN c.t AND c.t + INTERVAL 1 DAY)
            FROM events c WHERE event_type = 'add_to_cart' AND t >= '{LAST_QUARTER}'"""
        scored = models.cart_purchase_model(spark, awkward_dir).where(
            "score BETWEEN 0 AND 1"
        )
        assert_rows_equal(
            scored.drop("score"),
            connect_duckdb(awkward_dir).sql(expected_sql).fetchall(),
        )

    def test_held_out_purchases_do_not_leak_into_scores(self, spark, awkward_dir):
        events = read_table(spark, awkward_dir, "event_log")
        censored = events.where("event_type != 'purchase' OR event_time < '2024-10'")
        assert_rows_equal(
            *(
                score_carts(df, LAST_QUARTER).drop("purchased")
                for df in (events, censored)
            )
        )

    @pytest.mark.parametrize("earlier", [0, 3])
    def test_handles_training_data_without_purchases(self, spark, earlier):
        training_events = [
            make_event(event_type="add_to_cart", product_id=product)
            for product in range(earlier)
        ]
        cart = make_event(
            event_type="add_to_cart",
            event_time=event_time_at(0, LAST_QUARTER),
            price=None,
        )
        [row] = score_carts(
            make_df(spark, [*training_events, cart]), LAST_QUARTER
        ).collect()
        assert 0 <= row.score <= 0.5 and not row.purchased


class TestRecommendations:
    @pytest.mark.parametrize("tables", ["small_dir", "large_dir"])
    def test_hit_rate_beats_popularity_baseline(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        sql = connect_duckdb(data_dir).sql
        seen = products_by_user(sql(f"FROM {MET_SQL}").fetchall())
        all_interactions = products_by_user(
            sql(f"SELECT user_id, product_id FROM {PRODUCT_EVENTS}").fetchall()
        )
        popularity_sql = f"SELECT product_id FROM {MET_SQL} GROUP BY ALL ORDER BY count(*) DESC, product_id"
        popular = [product for (product,) in sql(popularity_sql).fetchall()]

        def recommend_popular(user):
            return [p for p in popular[: len(seen[user]) + 10] if p not in seen[user]][
                :10
            ]

        recommendations = models.product_recommendations(spark, data_dir).select(
            "user_id", "product_id"
        )
        recommended = products_by_user(collect_tuples(recommendations))
        hits = sum(
            not all_interactions[user].isdisjoint(recommended[user]) for user in seen
        )
        assert hits > sum(
            not all_interactions[user].isdisjoint(recommend_popular(user))
            for user in seen
        )

    def test_recommends_up_to_ten_unseen_products_per_user(
        self, spark, awkward_dir, layout
    ):
        seen = products_by_user(
            connect_duckdb(awkward_dir).sql(f"FROM {MET_SQL}").fetchall()
        )
        catalogue = set().union(*seen.values())
        recommendations = (
            models.product_recommendations(spark, awkward_dir)
            .toPandas()
            .sort_values("place")
        )
        assert set(recommendations.user_id) <= seen.keys()
        for user, seen_products in seen.items():
            user_recs = recommendations[recommendations.user_id == user]
            assert list(user_recs.place) == list(
                range(1, min(10, len(catalogue - seen_products)) + 1)
            )
            assert (
                user_recs.product_id.is_unique
                and set(user_recs.product_id) <= catalogue - seen_products
            )
            assert (
                user_recs.score.is_monotonic_decreasing
                and np.isfinite(user_recs.score).all()
            )

    def test_matches_brute_force_scoring_with_hub_product(self, spark, layout):
        rng = random.Random(0)
        paths = {
            user: [0, *rng.sample(range(1, 400), user % 6)] for user in range(2, 500)
        }
        paths[1] = [0, *range(1, 400, 3)]
        events = [
            make_event(user_id=user, product_id=product, event_time=event_time_at(step))
            for user, path in paths.items()
            for step, product in enumerate(path)
        ]
        user_counts = Counter(product for path in paths.values() for product in path)
        transitions = Counter(
            edge for path in paths.values() for edge in pairwise(path)
        )
        transitions.update([edge[::-1] for edge in transitions.elements()])
        out_degree = Counter(source for source, _ in transitions.elements())

        def score(path, product):
            affinity = max(
                transitions[source, product] / (out_degree[source] + SHRINKAGE)
                for source in path
            )
            return affinity + POPULARITY_WEIGHT * user_counts[product] / len(paths)

        expected = []
        for user, path in paths.items():
            top_products = sorted(
                (-score(path, product), product)
                for product in user_counts.keys() - path
            )[:10]
            expected += [
                (user, rank, product, -neg_score)
                for rank, (neg_score, product) in enumerate(top_products, 1)
            ]
        assert_rows_equal(recommend(make_df(spark, events), LAST_QUARTER), expected)

    def test_scoring_partitions_respect_task_row_limit(self, spark):
        events = [
            make_event(
                user_id=user,
                product_id=(user + step) % 50,
                event_time=event_time_at(step),
            )
            for user in range(400)
            for step in range(2)
        ]
        with using_settings(spark, {"spark.shoptally.taskRows": 400}):
            recommendations = recommend(make_df(spark, events), LAST_QUARTER)
            partition_sizes = Counter(
                collect_tuples(recommendations.selectExpr("spark_partition_id()"))
            )
        assert partition_sizes.total() == 4000 and max(partition_sizes.values()) <= 400

    def test_recommends_long_tail_when_all_popular_products_are_seen(self, spark):
        def make_user_events(user, products):
            return [
                make_event(
                    user_id=user, product_id=p, event_time=event_time_at(2000 * p)
                )
                for p in products
            ]

        events = (
            make_user_events(1, range(2500))
            + make_user_events(2, range(2500))
            + make_user_events(3, range(2500, 2504))
        )
        recommendations = recommend(make_df(spark, events), LAST_QUARTER).where(
            "user_id = 1"
        )
        assert_rows_equal(
            recommendations.select("place", "product_id"),
            enumerate(range(2500, 2504), 1),
        )


class TestForecast:
    FIRST = date(2024, 12, 3)

    def forecast(self, spark, count_fn):
        days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(365)]
        rows = [
            (country, day, count_fn(country, day))
            for country in ("DE", "US")
            for day in days
        ]
        counts = spark.createDataFrame(
            rows, "country string, event_day date, events long"
        )
        return forecast_days(counts, self.FIRST)

    def test_beats_training_mean_baseline(self, spark, large_dir):
        forecasts = models.daily_events_forecast(spark, large_dir).toPandas()
        means_sql = f"""SELECT country, count(*) / 337 FROM {with_event_time_sql("event_log")}
                    WHERE t >= '2024-01-01' AND t < '{self.FIRST}' GROUP BY country"""
        baseline = forecasts.country.map(
            dict(connect_duckdb(large_dir).sql(means_sql).fetchall())
        )
        assert len(forecasts) == 5 * 28
        assert (forecasts.forecast - forecasts.events).abs().sum() < (
            baseline - forecasts.events
        ).abs().sum()

    def test_learns_weekly_seasonality_despite_outlier_and_all_zero_country(
        self, spark
    ):
        def get_event_count(country, day):
            sale_multiplier = 20 if day == date(2024, 11, 29) else 1
            return (
                0
                if country == "US"
                else sale_multiplier * (300 if day.weekday() >= 5 else 100)
            )

        forecasts = self.forecast(spark, get_event_count).toPandas()
        assert np.allclose(forecasts.forecast, forecasts.events, rtol=0.02)

    def test_first_training_month_affects_forecast(self, spark):
        def mean_forecast(january_count):
            forecasts = self.forecast(
                spark, lambda country, day: january_count if day.month == 1 else 100
            )
            return forecasts.agg(F.avg("forecast")).first()[0]

        assert (
            mean_forecast(100) == pytest.approx(100) and 101 < mean_forecast(10) < 115
        )

    def test_held_out_days_do_not_leak_into_forecast(self, spark):
        baseline = self.forecast(spark, lambda country, day: day.day)
        with_spike = self.forecast(
            spark, lambda country, day: day.day if day < self.FIRST else 10**6
        )
        assert_rows_equal(baseline.drop("events"), with_spike.drop("events"))


class TestRunTime:
    @staticmethod
    def run(run_id, rows, cores, **overrides):
        return {
            "run_id": run_id,
            "results_dir": "results",
            "finished_at": NOON + timedelta(hours=run_id),
            "run_mode": "local",
            "wall_clock_sec": rows / cores / 1e4,
            "total_rows": rows,
            "effective_config": {PARALLELISM_SETTING: str(cores)},
        } | overrides

    def predictions(self, spark, runs):
        return (
            predict_latest_runs(make_df(spark, runs, "run_ledger"))
            .orderBy("run_id")
            .toPandas()
        )

    @pytest.mark.parametrize("tables", ["small_dir", "large_dir"])
    def test_median_error_on_held_out_runs(self, spark, request, tables):
        runs = models.run_time_model(spark, request.getfixturevalue(tables)).toPandas()
        assert (runs.predicted_sec / runs.wall_clock_sec - 1).abs().median() <= 0.35

    def test_tied_latest_runs_are_predicted_without_target_leakage(self, spark):
        history = [self.run(n, 10 ** (6 + n % 4), 2 ** (1 + n % 5)) for n in range(40)]
        latest = {"finished_at": datetime(2024, 12, 1), "wall_clock_sec": 1.0}
        unseen_mode = latest | {"run_mode": "k8s", "effective_config": None}
        runs = [
            *history,
            self.run(50, 10**8, 4, **latest),
            self.run(51, 10**8, 4, **unseen_mode),
        ]
        actual = self.predictions(spark, runs)
        assert list(actual.run_id) == [50, 51]
        assert actual.predicted_sec[0] == pytest.approx(2500, rel=0.05)
        assert 0 < actual.predicted_sec[1] < np.inf

    def test_handles_zero_or_one_training_run(self, spark):
        assert pd.isna(
            self.predictions(spark, [self.run(1, 10**6, 2)]).predicted_sec[0]
        )
        two_runs = [self.run(1, 10**6, 2), self.run(2, 10**6, 2)]
        assert self.predictions(spark, two_runs).predicted_sec[0] == pytest.approx(50)


class TestUnusualUsers:
    def test_flags_bot_and_shared_account(self, spark):
        event_types = list(ACTIVITY_EVENT_TYPES.values())
        countries = ["DE", "US", "RU", "CN", "BR"]
        normal_events = [
            make_event(
                user_id=user,
                event_type=event_types[n % 4],
                event_time=event_time_at(n * 2500),
            )
            for user in range(10, 210)
            for n in range(3 + user % 12)
        ]
        bot_events = [
            make_event(user_id=2, event_time=event_time_at(n)) for n in range(600)
        ]
        shared_account_events = [
            make_event(
                user_id=3,
                event_type=event_types[n % 4],
                country=countries[n % 5],
                event_time=None,
            )
            for n in range(60)
        ]
        scores = score_users(
            make_df(
                spark,
                [
                    *normal_events,
                    *bot_events,
                    *shared_account_events,
                    make_event(user_id=None),
                ],
            )
        )
        assert scores.where(F.col("score") >= 0).count() == 202
        flagged = scores.where("unusual").select("user_id", "reason")
        assert_rows_equal(flagged, [(2, "burst"), (3, "many_countries")])

    def test_flags_slow_poller_and_bulk_buyer_with_normal_event_volume(
        self, spark, layout
    ):
        rng = random.Random(0)
        non_purchase_types = ["view", "view", "click", "click", "add_to_cart"] * 2

        def make_user_events(
            user, num_events, event_types=(*non_purchase_types, "purchase")
        ):
            samples = zip(
                rng.sample(range(10**7), num_events),
                rng.choices(event_types, k=num_events),
            )
            return [
                make_event(
                    user_id=user, event_time=event_time_at(s), event_type=event_type
                )
                for s, event_type in samples
            ]

        events = [
            row
            for user in range(10, 210)
            for row in make_user_events(user, 3 + user % 40)
        ]
        poller_events = [
            row | {"event_time": event_time_at(900 * n)}
            for n, row in enumerate(make_user_events(2, 20))
        ]
        events += [
            *poller_events,
            *make_user_events(2, 8),
            *make_user_events(3, 20, ["purchase"]),
            *make_user_events(3, 8),
        ]
        flagged = (
            score_users(make_df(spark, events))
            .where("unusual")
            .select("user_id", "reason")
        )
        assert_rows_equal(flagged, [(2, "fixed_pace"), (3, "bulk_buying")])

    def test_guest_account_scores_highest_and_flag_rate_is_low(self, spark, small_dir):
        users = (
            models.unusual_user_scores(spark, small_dir).toPandas().set_index("user_id")
        )
        assert users.score.idxmax() == 1 and users.unusual[1]
        assert users.unusual.mean() < 0.03

    def test_ordinary_user_rollups_exclude_only_flagged_users(self, spark, small_dir):
        flagged = (
            models.unusual_user_scores(spark, small_dir).where("unusual").collect()
        )
        flagged_ids = [row.user_id for row in flagged]
        unflagged_sql = (
            f"(FROM event_log WHERE user_id IS NULL OR user_id NOT IN {flagged_ids})"
        )
        result = models.rollup_ordinary_users(spark, small_dir)
        assert_matches_sql(
            result, small_dir, f"FROM {dimension_rollups_sql(unflagged_sql)}"
        )
