"""Tests comparing approximate aggregations with exact results computed in plain Python."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import pytest

from footfall.analytics import estimates
from footfall.queries import inputs, live_metrics, traffic
from tests.odd_dataset import write_dataset
from tests.support import (
    SITE,
    detail_row,
    make_visit_event,
    group_by_key,
    is_item_visit,
    read_table_rows,
)


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    """Write a synthetic dataset with more distinct visitors than the sketches can track exactly."""
    rng = random.Random(3)
    requests = [
        detail_row(
            cms_id=rng.choice([1, 1, 1, 2]),
            time=f"2024-03-{rng.choice([1, 7, 8]):02} 12:00:00",
            ip=str(rng.randrange(40_000)),
            traffic=int(rng.paretovariate(1) * 1000),
            url=f"{SITE}{int(rng.paretovariate(0.2))}",
        )
        for _ in range(90_000)
    ]
    visits = [
        make_visit_event(rng.randrange(600), ip=str(rng.randrange(40_000)))
        for _ in range(60_000)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("crowd"),
        {"visit_detail": requests, "visit_events": visits},
    )


@pytest.fixture(params=["odd_dataset", "crowd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(actual, groups):
    """Assert that ``actual`` maps each group to its exact row count and a unique visitor estimate within tolerance."""
    assert {key: hits for key, (hits, _) in actual.items()} == {
        key: len(rows) for key, rows in groups.items()
    }
    for key, rows in groups.items():
        assert actual[key][1] == pytest.approx(
            len({row.ip for row in rows}), rel=0.05, abs=2
        )


def parse_log_day(log_day):
    try:
        return (
            date(int(log_day[:4]), int(log_day[4:6]), int(log_day[6:]))
            if len(log_day) == 8
            else None
        )
    except ValueError:
        return None


def test_daily_visitors_per_item(spark, data_dir):
    result = traffic.approx_daily_content_uv(spark, str(data_dir)).collect()
    requests = filter(is_item_visit, read_table_rows(data_dir, "visit_detail"))
    rows_by_day_item = group_by_key(
        requests, lambda row: (row.log_day, row.cms_type, row.cms_id)
    )
    assert_close_counts(
        {row[:3]: (row.pv, row.approx_uv) for row in result}, rows_by_day_item
    )


def test_weekly_visitors_per_region(spark, data_dir):
    result = traffic.approx_weekly_region_uv(spark, str(data_dir)).collect()
    requests = (
        row
        for row in read_table_rows(data_dir, "visit_detail")
        if row.ip and parse_log_day(row.log_day)
    )
    daily_groups = group_by_key(
        requests,
        lambda row: (
            parse_log_day(row.log_day),
            "未知" if row.city is None else row.city,
        ),
    )
    weekly_groups = {
        (day, city): [
            row
            for days_ago in range(7)
            for row in daily_groups.get((day - timedelta(days_ago), city), [])
        ]
        for day, city in daily_groups
    }
    assert_close_counts(
        {(parse_log_day(row.log_day), row.city): row[2:] for row in result},
        weekly_groups,
    )


def test_sketch_size_is_bounded_at_high_cardinality(spark, crowd):
    summaries = estimates.summarize_daily_regions(
        inputs.detail(spark, str(crowd))
    ).collect()
    assert min(row.pv for row in summaries) > 25_000
    assert max(len(row.visitors) for row in summaries) < 8_500


def test_online_visitors_per_sliding_window(spark, data_dir):
    result = live_metrics.stream_approx_online_users(spark, str(data_dir)).collect()
    visits = (
        row
        for row in read_table_rows(data_dir, "visit_events")
        if row.ip and row.time_ms > 0
    )
    rows_by_minute = group_by_key(visits, lambda row: row.time_ms // 60_000)
    rows_by_window = {
        (start * 60_000, (start + 5) * 60_000): [
            row for i in range(5) for row in rows_by_minute.get(start + i, [])
        ]
        for start in {
            minute - offset for minute in rows_by_minute for offset in range(5)
        }
    }
    assert_close_counts(
        {row[:2]: (row.hits, row.approx_online) for row in result}, rows_by_window
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    result = {
        row[:2]: row
        for row in traffic.approx_response_size_quantiles(
            spark, str(data_dir)
        ).collect()
    }
    requests = (
        row
        for row in read_table_rows(data_dir, "visit_detail")
        if row.traffic is not None
    )
    rows_by_day_type = group_by_key(
        requests, lambda row: (row.log_day, row.cms_type or "")
    )

    assert result.keys() == rows_by_day_type.keys()
    for key, actual in result.items():
        sizes = sorted(row.traffic for row in rows_by_day_type[key])
        rank_tolerance = 0.002 * len(sizes) + 1
        assert (actual.hits, actual.max_bytes) == (len(sizes), sizes[-1])
        for quantile, size in (
            (0.5, actual.p50_bytes),
            (0.95, actual.p95_bytes),
            (0.99, actual.p99_bytes),
        ):
            min_rank = bisect_left(sizes, size) + 1
            max_rank = bisect_right(sizes, size)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(sizes)
                <= max_rank + rank_tolerance
            )


@pytest.mark.parametrize("per_thousand", [2, 20])
def test_finds_all_heavy_hitter_urls_with_exact_counts(spark, data_dir, per_thousand):
    result = traffic.approx_heavy_urls(
        spark, str(data_dir), per_thousand / 1000
    ).collect()
    hits = Counter(
        row.url for row in read_table_rows(data_dir, "visit_detail") if row.url
    )
    total = hits.total()
    assert sorted(result) == sorted(
        (url, n, total) for url, n in hits.items() if n * 1000 >= per_thousand * total
    )
