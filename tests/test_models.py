"""Model tests: compare deterministic columns with plain Python references and check quality on held-out data."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from footfall import schemas
from footfall.models import recommendations
from footfall.models.anomalies import AnomalyScores, NormalTraffic
from footfall.models.forecast import forecast_hourly_views
from footfall.models.recommendations import Recommender
from footfall.models.robots import score_robots
from footfall.models.segments import segment_visitors
from footfall.queries import audience, inputs, live_metrics
from footfall.queries.audience_sql import CONTENT_TRANSITIONS
from footfall.settings import CONTENT_TYPES
from footfall.sources.dataset import read_table
from footfall.workspace import materialize
from tests.odd_dataset import write_dataset
from tests.support import (
    START_MS,
    to_multiset,
    detail_row,
    make_visit_event,
    make_df,
    group_by_key,
    is_item_visit,
    collect_rows,
    run_sql,
    count_shuffle_rows,
    read_table_rows,
)
from tests.test_live_metrics import MetricHarness

CUTOFF = datetime(2024, 3, 4)


def requests_by_visitor(data_dir):
    return group_by_key(
        (row for row in read_table_rows(data_dir, "visit_detail") if row.ip),
        lambda row: row.ip,
    )


class TestRobots:
    def test_scores_all_visitors_and_ignores_conflicting_labels(
        self, spark, odd_dataset
    ):
        labels_by_ip = group_by_key(
            read_table_rows(odd_dataset, "visitor_labels"), lambda row: row.ip
        )
        expected = {}
        for ip in requests_by_visitor(odd_dataset):
            distinct_labels = {row.is_robot for row in labels_by_ip.get(ip, [])} - {
                None
            }
            split = "test" if ip[-1] in "147" else "train"
            expected[ip] = (
                (*distinct_labels, split)
                if len(distinct_labels) == 1
                else (None, "unlabelled")
            )

        result = audience.robot_classifier(spark, str(odd_dataset)).collect()
        assert sorted(row.ip for row in result) == sorted(expected)
        assert {row.ip: (row.is_robot, row.label_use) for row in result} == expected
        assert all(0 <= row.robot_score <= 1 for row in result)

    def test_holdout_auc_meets_threshold_without_label_leakage(self, spark, datasets):
        data_dir = str(datasets / "sf0.1")
        detail_df = inputs.detail(spark, data_dir)
        labels_df = read_table(spark, data_dir, "visitor_labels")
        scores = score_robots(detail_df, labels_df)
        holdout_by_label = group_by_key(
            scores.visitors.filter("label_use = 'test'").collect(),
            lambda row: row.is_robot,
        )
        pairwise_diffs = np.subtract.outer(
            *(
                [row.robot_score for row in holdout_by_label[label]]
                for label in (True, False)
            )
        )
        assert scores.test_auc == pytest.approx(
            (np.sign(pairwise_diffs).mean() + 1) / 2
        )
        assert scores.test_auc >= 0.8

        flipped_labels_df = labels_df.withColumn(
            "is_robot", col("is_robot") != col("ip").rlike("[147]$")
        )
        before_df, after_df = (
            s.visitors.select("ip", "robot_score")
            for s in (scores, score_robots(detail_df, flipped_labels_df))
        )
        assert dict(collect_rows(after_df)) == pytest.approx(
            dict(collect_rows(before_df)), abs=1e-6
        )

    def test_rankings_exclude_labelled_and_predicted_robots(self, spark, tmp_path):
        def make_robot_requests(ip):
            return [
                detail_row("video", 9, f"2024-03-10 03:00:{second:02}", ip)
                for second in range(50)
            ]

        def make_human_requests(ip):
            return [
                detail_row("video", 1, f"2024-03-10 {hour}:00:00", ip)
                for hour in (10, 15)
            ]

        requests = [
            row
            for n in "235689"
            for row in make_robot_requests(f"2.0.0.{n}")
            + make_human_requests(f"1.0.0.{n}")
        ]
        requests += [
            *make_robot_requests("unlabelled"),
            *make_human_requests("::1"),
            *make_human_requests(None),
            *make_human_requests(""),
            *make_robot_requests("gateway-7"),
        ]
        labels = [
            (f"{first_octet}.0.0.{n}", first_octet == 2)
            for first_octet in (1, 2)
            for n in "235689"
        ] + [("gateway-7", False)]
        write_dataset(tmp_path, {"visit_detail": requests, "visitor_labels": labels})
        ranking_df = audience.top_videos_without_robots(spark, str(tmp_path))
        assert sorted(collect_rows(ranking_df)) == [
            ("20240310", 1, 18),
            ("20240310", 9, 50),
        ]


class TestSegments:
    def test_shares_are_exact_and_visitors_are_near_their_centroid(
        self, spark, data_dir
    ):
        result = audience.visitor_segments(spark, str(data_dir)).collect()
        requests_by_ip = requests_by_visitor(data_dir)
        assert sorted(row.ip for row in result) == sorted(requests_by_ip)
        for row in result:
            type_counts = Counter(
                r.cms_type if r.cms_type in CONTENT_TYPES else "other"
                for r in requests_by_ip[row.ip]
            )
            assert row[1:7] == (
                type_counts.total(),
                *(
                    type_counts[cms_type] / type_counts.total()
                    for cms_type in (*CONTENT_TYPES, "other")
                ),
            )

        shares = np.array([row[2:7] for row in result])
        segment_ids = np.array([row.segment for row in result])
        assert set(segment_ids) == {0, 1, 2, 3}
        sq_distances = np.stack(
            [
                ((shares - shares[segment_ids == s].mean(axis=0)) ** 2).sum(axis=1)
                for s in range(4)
            ]
        )
        assigned_sq_distances = np.choose(segment_ids, sq_distances)
        assert (
            np.mean(assigned_sq_distances <= sq_distances.min(axis=0) + 1e-12) >= 0.95
        )
        assert (
            assigned_sq_distances.sum()
            <= 0.65 * ((shares - shares.mean(axis=0)) ** 2).sum()
        )

    @pytest.mark.parametrize("mixes", [1, 3, 4])
    def test_up_to_k_distinct_feature_vectors_get_separate_segments_despite_skew(
        self, spark, mixes
    ):
        common_rows = [detail_row("video", ip=str(n)) for n in range(500)]
        rare_rows = [
            detail_row(cms_type, ip=f"rare {cms_type}")
            for cms_type in ("code", None, "learn")[: mixes - 1]
        ]
        segmented_df = segment_visitors(
            make_df(spark, common_rows + rare_rows, schemas.DETAIL)
        )
        assert sorted(
            count for _, count in collect_rows(segmented_df.groupBy("segment").count())
        ) == [1] * len(rare_rows) + [500]


class TestRecommendations:
    def test_recommends_top_unseen_items_from_full_catalogue(self, spark, odd_dataset):
        visits_by_ip = group_by_key(
            filter(is_item_visit, read_table_rows(odd_dataset, "visit_detail")),
            lambda row: row.ip,
        )
        seen = {
            ip: {(row.cms_type, row.cms_id) for row in rows}
            for ip, rows in visits_by_ip.items()
        }
        visitor_counts = Counter(item for items in seen.values() for item in items)
        weights, totals = Counter(), Counter()
        for row in run_sql(odd_dataset, CONTENT_TRANSITIONS)[1]:
            for source, target in ((row[:2], row[2:4]), (row[2:4], row[:2])):
                weights[source, target] += row[4]
                totals[source] += row[4]

        def compute_score(ip, item):
            affinities = (
                weights[seen_item, item] / (totals[seen_item] + 3)
                for seen_item in seen[ip]
            )
            return visitor_counts[item] / len(seen) + sum(affinities)

        result = audience.content_recommendations(
            spark, str(odd_dataset), cutoff_day="\U0010ffff"
        ).collect()
        recommendations_by_ip = group_by_key(
            sorted(result, key=lambda row: row.place), lambda row: row.ip
        )
        assert recommendations_by_ip.keys() == {
            ip for ip in seen if visitor_counts.keys() - seen[ip]
        }
        for ip, rows in recommendations_by_ip.items():
            unseen_scores = {
                item: compute_score(ip, item)
                for item in visitor_counts.keys() - seen[ip]
            }
            top_scores = sorted(unseen_scores.values(), reverse=True)[:5]
            assert [row.place for row in rows] == list(range(1, len(top_scores) + 1))
            assert [row.score for row in rows] == pytest.approx(top_scores)
            assert [
                unseen_scores.pop((row.cms_type, row.cms_id)) for row in rows
            ] == pytest.approx(top_scores)

        limited_result = (
            Recommender.fit(inputs.detail(spark, str(odd_dataset)), proposals=1)
            .recommend()
            .collect()
        )
        expected = [
            compute_score(row.ip, (row.cms_type, row.cms_id)) for row in limited_result
        ]
        assert [row.score for row in limited_result] == pytest.approx(expected) and len(
            expected
        ) == len(result)

    def test_trains_on_data_before_cutoff_and_excludes_seen_items(
        self, spark, tmp_path
    ):
        interactions = [
            ("all", 1),
            ("all", 2),
            ("all", 3),
            ("some", 1),
            ("some", 0),
            ("", 4),
            (None, 5),
        ]
        train_rows = [
            detail_row("video", cms_id, "2024-03-03 10:00:00", ip)
            for ip, cms_id in interactions
        ]
        write_dataset(
            tmp_path,
            {
                "visit_detail": [
                    *train_rows,
                    detail_row(cms_id=2, ip="some"),
                    detail_row(cms_id=6),
                ]
            },
        )
        recommendations_df = audience.content_recommendations(spark, str(tmp_path))
        assert sorted(
            collect_rows(recommendations_df.select("ip", "place", "cms_id"))
        ) == [("some", 1, 2), ("some", 2, 3)]

    def test_hit_rate_beats_popularity_baseline(self, spark, datasets):
        detail_df = inputs.detail(spark, str(datasets / "sf0.1"))
        is_train = col("log_day") < "20240304"
        model = Recommender.fit(detail_df.filter(is_train))
        rates = model.hit_rates(model.recommend(), detail_df.filter(~is_train))
        assert rates.model > rates.most_popular

        visited = set(
            collect_rows(detail_df.filter(~is_train).select("ip", "cms_type", "cms_id"))
        )
        for recommendations_df, rate in (
            (model.recommend(), rates.model),
            (model.most_popular(), rates.most_popular),
        ):
            recommended = set(
                collect_rows(recommendations_df.select("ip", "cms_type", "cms_id"))
            )
            assert rate == pytest.approx(
                len({ip for ip, *_ in recommended & visited})
                / len({ip for ip, *_ in recommended})
            )

    def test_shuffles_far_fewer_rows_than_candidate_count(self, spark, monkeypatch):
        def build_item_expr(id_expr):
            return f"named_struct('cms_type', 'video', 'cms_id', {id_expr}) AS item"

        def materialize_spy(df, purpose):
            shuffle_counts.append(count_shuffle_rows(df))
            return materialize(df, purpose)

        num_visitors = 200
        items_per_visitor = 10
        links_per_item = 50
        shuffle_counts = []
        popularity_df = spark.range(1, 600).selectExpr(
            build_item_expr("id"), "id AS rank", "1 / id AS share"
        )
        seen_df = spark.range(num_visitors * items_per_visitor).selectExpr(
            "string(id DIV 10) AS ip", build_item_expr("id % 10 + 1")
        )
        affinities_df = spark.range(items_per_visitor * links_per_item).selectExpr(
            build_item_expr("id % 10 + 1"),
            "id + 100 AS rank",
            "id / 500 AS affinity",
            "true AS proposes",
        )
        monkeypatch.setattr(recommendations, "materialize", materialize_spy)
        recommendations_df = materialize_spy(
            Recommender(seen_df, popularity_df, affinities_df).recommend(2), "result"
        )
        assert to_multiset(recommendations_df.select("place", "cms_id")) == to_multiset(
            [(1, 599), (2, 598)] * num_visitors
        )
        assert (
            0
            < sum(shuffle_counts)
            < num_visitors * items_per_visitor * links_per_item / 4
        )

    @pytest.mark.parametrize(
        "room, size", [("_SHARED_PROPOSALS_BYTES", 1000), ("_ITEMS_PER_PART", 4)]
    )
    def test_results_are_unchanged_when_catalogue_or_visitor_history_exceeds_size_limit(
        self, spark, monkeypatch, room, size
    ):
        def collect_recommendations():
            rows = (
                Recommender(model.seen, model.popularity, model.affinities)
                .recommend()
                .collect()
            )
            return {row[:4]: row.score for row in rows}

        rng = random.Random(3)
        requests = [
            detail_row(
                "video",
                rng.randint(1, 60),
                f"2024-03-01 10:{minute:02}:00",
                f"1.0.0.{history_length}",
            )
            for history_length in range(1, 30)
            for minute in range(history_length)
        ]
        model = Recommender.fit(make_df(spark, requests, schemas.DETAIL), proposals=3)
        expected = collect_recommendations()
        monkeypatch.setattr(recommendations, room, size)
        assert (
            collect_recommendations() == pytest.approx(expected)
            and len(expected) == 29 * 5
        )


class TestForecast:
    def test_returns_actuals_and_forecast_for_each_type_and_hour(
        self, spark, odd_dataset
    ):
        result = audience.hourly_traffic_forecast(spark, str(odd_dataset)).collect()
        hours = [str(CUTOFF + timedelta(hours=n)) for n in range(168)]
        well_formed = (
            row
            for row in read_table_rows(odd_dataset, "visit_detail")
            if len(row.log_time) == 19
        )
        views = Counter(
            (row.cms_type, row.log_time[:13])
            for row in well_formed
            if row.log_time[17:] < "60"
        )

        expected = [
            (cms_type, hour, views[cms_type, hour[:13]])
            for cms_type in CONTENT_TYPES
            for hour in hours
        ]
        assert sorted(row[:3] for row in result) == sorted(expected)
        assert all(0 <= row.forecast_pv < math.inf for row in result)

    def test_captures_weekly_seasonality_ignoring_spikes_outages_and_post_cutoff_rows(
        self, spark
    ):
        def get_seasonal_views(hour):
            return {9: 2, 20: 6}.get(hour.hour, 0) // (2 if hour.weekday() >= 5 else 1)

        train_hours = [CUTOFF - timedelta(hours=n) for n in range(1, 21 * 24 + 1)]
        requests = [
            detail_row(time=str(hour))
            for hour in train_hours
            for _ in range(get_seasonal_views(hour))
            if hour.day != 20
        ]
        requests += [
            detail_row(time=time)
            for time in ("2024-02-27 03:00:00", "2024-03-05 11:00:00")
        ] * 500
        forecast_rows = forecast_hourly_views(
            make_df(spark, requests, schemas.DETAIL), CUTOFF
        ).hours.collect()
        expected = [
            get_seasonal_views(datetime.fromisoformat(row.hour_start))
            * (row.cms_type == "video")
            for row in forecast_rows
        ]
        assert [row.forecast_pv for row in forecast_rows] == pytest.approx(expected)

    def test_training_has_no_lookback_limit(self, spark):
        old_visits_df = make_df(
            spark, [detail_row(time="2023-01-02 09:00:00")] * 3, schemas.DETAIL
        )
        nonzero_forecast_df = forecast_hourly_views(
            old_visits_df, CUTOFF, hours=24
        ).hours.filter("forecast_pv > 0")
        assert collect_rows(nonzero_forecast_df) == [
            ("video", "2024-03-04 09:00:00", 0, 3.0)
        ]

    def test_mae_beats_mean_baseline(self, spark, datasets):
        forecast = forecast_hourly_views(
            inputs.detail(spark, str(datasets / "sf0.1")), CUTOFF
        )
        errors = [
            abs(row.forecast_pv - row.actual_pv) for row in forecast.hours.collect()
        ]
        assert forecast.error == pytest.approx(np.mean(errors))
        assert forecast.error <= 0.7 * forecast.flat_error


class TestAnomalies:
    def test_alerts_only_on_spikes_and_site_or_regional_outages(self, spark, tmp_path):
        rng = random.Random(5)

        def make_normal_requests(count, cities=("North", "South", None)):
            return [
                (rng.choice([1, 1, 2, 3, 0]), rng.choice(cities)) for _ in range(count)
            ]

        history = [
            detail_row("video", cms_id, f"2024-03-01 10:{minute:02}:00", city=city)
            for minute in range(60)
            for cms_id, city in make_normal_requests(100)
        ]
        requests_by_minute = [
            make_normal_requests(90),
            make_normal_requests(110),
            make_normal_requests(100, ("North", None)),
        ]
        requests_by_minute.append(
            make_normal_requests(100)
            + [(77, city) for _, city in make_normal_requests(20)]
        )
        requests_by_minute += [
            make_normal_requests(1000),
            make_normal_requests(100),
            [],
            [],
            make_normal_requests(100),
        ]
        visits = [
            (
                *make_visit_event(minute * 60, cms_id)[:-2],
                city,
                START_MS + minute * 60_000,
            )
            for minute, requests in enumerate(requests_by_minute)
            for cms_id, city in requests
        ]
        metric = AnomalyScores(
            NormalTraffic.learn(make_df(spark, history, schemas.DETAIL))
        )
        alerts = (
            metric.over(make_df(spark, visits, schemas.VISIT_EVENTS))
            .filter("is_alert")
            .collect()
        )
        actual = sorted(
            ((row.window_start - START_MS) // 60_000, row.subject, row.score > 0)
            for row in alerts
        )
        assert actual == [
            (2, "South", False),
            (3, "video:77", True),
            (4, "", True),
            (6, "", False),
            (7, "", False),
        ]

        harness = MetricHarness(spark, tmp_path)
        for batch in (
            visits[:420],
            visits[420:1520],
            [*visits[1520:], make_visit_event(545)],
        ):
            streamed_df = harness.process(metric, *batch)
        assert to_multiset(streamed_df.filter("is_alert")) == to_multiset(alerts)

    def test_small_region_outage_alerts_only_at_high_site_traffic(self, spark):
        history = [detail_row(cms_id=0, city="North")] * 499 + [
            detail_row(cms_id=0, city="Small")
        ]
        time_col = (
            when(col("id") < 100, START_MS)
            .otherwise(START_MS + 60_000)
            .alias("time_ms")
        )
        visits_df = (
            spark.range(50_100)
            .select(time_col)
            .selectExpr("*", "'' AS cms_type", "0 AS cms_id", "'North' AS city")
        )
        scores_df = AnomalyScores(
            NormalTraffic.learn(make_df(spark, history, schemas.DETAIL))
        ).over(visits_df)
        small_region_df = scores_df.filter("subject = 'Small'").select(
            "window_start", "hits", "is_alert"
        )
        assert collect_rows(small_region_df) == [(START_MS + 60_000, 0, True)]

    def test_detects_all_spikes_and_outage_with_few_false_positives(
        self, spark, datasets
    ):
        visits = [
            row
            for row in read_table_rows(datasets / "sf0.1", "visit_events")
            if row.time_ms > 0
        ]
        visits_by_minute = group_by_key(
            visits, lambda row: row.time_ms // 60_000 * 60_000
        )
        spike_minutes = {
            minute for minute, rows in visits_by_minute.items() if len(rows) > 1000
        }
        busy_minutes = {
            minute for minute, rows in visits_by_minute.items() if len(rows) > 200
        }
        outage_minutes = (
            set(range(min(busy_minutes), max(busy_minutes), 60_000))
            - visits_by_minute.keys()
        )

        alerts = (
            live_metrics.live_anomaly_scores(spark, str(datasets / "sf0.1"))
            .filter("is_alert")
            .collect()
        )
        alert_minutes = {row.window_start for row in alerts}
        assert (
            len(spike_minutes) == 3
            and outage_minutes
            and spike_minutes | outage_minutes <= alert_minutes
            and len(alert_minutes - spike_minutes - outage_minutes) <= 3
        )

    def test_counts_all_streamed_visits_and_scores_are_finite(self, spark, odd_dataset):
        expected = Counter()
        for row in read_table_rows(odd_dataset, "visit_events"):
            if row.time_ms > 0:
                window_start = row.time_ms // 60_000 * 60_000
                expected[
                    window_start, "region", "未知" if row.city is None else row.city
                ] += 1
                if row.cms_type and row.cms_id > 0:
                    expected[window_start, "item", f"{row.cms_type}:{row.cms_id}"] += 1

        result = live_metrics.live_anomaly_scores(spark, str(odd_dataset)).collect()
        rows_with_hits = [row for row in result if row.hits and row.dimension != "site"]
        assert {
            (row.window_start, row.dimension, row.subject): row.hits
            for row in rows_with_hits
        } == expected
        assert all(math.isfinite(row.score) and row.expected_hits > 0 for row in result)


def test_most_popular_skips_seen_items_for_visitor_with_large_history(spark):
    item_expr = "named_struct('cms_type', 'video', 'cms_id', id) AS item"
    popularity_df = spark.range(1, 5000).selectExpr(
        item_expr, "id AS rank", "1 / id AS share"
    )
    seen_df = popularity_df.filter("rank <= 4094").selectExpr("'8.8.8.8' AS ip", "item")
    model = Recommender(
        seen_df,
        popularity_df,
        popularity_df.selectExpr("item", "rank", "share AS affinity").limit(0),
    )
    recommended = sorted(
        (row.place, row.cms_id) for row in model.most_popular(4).collect()
    )
    assert recommended == [(1, 4095), (2, 4096), (3, 4097), (4, 4098)]
