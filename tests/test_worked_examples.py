"""Edge-case tests for catalog queries, using small inputs and hand-computed expected results.

All log lines and messages, including the malformed ones, are synthetic.
"""

from datetime import datetime, timedelta

import pytest

from footfall.queries.catalog import QUERIES
from footfall.queries.dashboards import DEFAULT_NOW_MS
from tests.odd_dataset import MALFORMED_JSON, write_dataset
from tests.support import (
    IP_RANGES,
    SITE,
    START_MS,
    to_multiset,
    detail_row,
    make_visit_event,
    json_message,
    messages,
    server_line,
    tab_line,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables, leaving all other tables empty."""
    return lambda query_name, **tables: to_multiset(
        QUERIES[query_name](spark, str(write_dataset(tmp_path, tables)))
    )


def at(offset_seconds, cms_id=1, ip="a", cms_type="video", **fields):
    """Build a visit detail row timestamped ``offset_seconds`` after 2024-03-01 00:00:00."""
    return detail_row(
        cms_type,
        cms_id,
        str(datetime(2024, 3, 1) + timedelta(seconds=offset_seconds)),
        ip,
        **fields,
    )


def log_lines(*lines):
    return [
        ("a.log", line_number, "nginx", line)
        for line_number, line in enumerate(lines, 1)
    ]


def test_session_spans_midnight_and_gap_of_exactly_30_minutes(run):
    requests = [
        at(-900),
        at(900, 2, traffic=None),
        at(900, 2),
        at(900, 0),
        at(2701),
        at(0, ip=""),
        at(0, ip=None),
    ]
    assert run("visitor_sessions", visit_detail=requests) == to_multiset(
        [
            ("a", "2024-02-29 23:45:00", "2024-03-01 00:15:00", 1800, 4, 2, 300),
            ("a", "2024-03-01 00:45:01", "2024-03-01 00:45:01", 0, 1, 1, 100),
        ]
    )


def test_retention_counts_calendar_days_since_first_visit(run):
    requests = [
        at(-1),
        at(-1, ip="b"),
        at(0),
        at(1),
        at(0, ip="c"),
        at(2 * SECONDS_PER_DAY, ip="b"),
    ]
    expected = [
        ("20240229", 0, 2, 2, 1.0),
        ("20240229", 1, 1, 2, 0.5),
        ("20240229", 3, 1, 2, 0.5),
    ]
    assert run("visitor_retention", visit_detail=requests) == to_multiset(
        [*expected, ("20240301", 0, 1, 1, 1.0)]
    )


def test_rolling_window_counts_distinct_visitors_over_7_days(run):
    requests = [
        at(0),
        at(0, ip="b"),
        at(6 * SECONDS_PER_DAY, ip="b"),
        at(7 * SECONDS_PER_DAY, ip="c"),
    ]
    expected = [("20240301", 2, 2, 2), ("20240307", 1, 0, 2), ("20240308", 1, 1, 2)]
    assert run("rolling_weekly_visitors", visit_detail=requests) == to_multiset(
        expected
    )


def test_transitions_link_consecutive_views_within_30_minutes_and_break_ties_by_type(
    run,
):
    requests = [
        at(3000, 1),
        at(3000, 9, cms_type="code"),
        at(3001, 0),
        at(4800, 2),
        at(4800, 2),
        at(6601, 3),
    ]
    requests += [at(0, 1, "b"), at(1, 1, "b"), at(2, 3, "b")]
    expected = [
        ("code", 9, "video", 1, 1, 1.0),
        ("video", 1, "video", 2, 1, 0.5),
        ("video", 1, "video", 3, 1, 0.5),
    ]
    assert run("content_transitions", visit_detail=requests) == to_multiset(expected)


def test_track_edge_requires_two_transitions_and_10_percent_share_for_both_items(run):
    edge_weights = {(1, 2): 2, (3, 2): 18, (4, 5): 2, (5, 6): 19, (7, 8): 1}
    requests = [
        at(second, cms_id, f"{edge} {n}")
        for edge, weight in edge_weights.items()
        for n in range(weight)
        for second, cms_id in enumerate(edge[:: 1 if n else -1])
    ]
    tracks = {1: (1, 3), 2: (1, 3), 3: (1, 3), 5: (5, 2), 6: (5, 2)}
    assert run("content_tracks", visit_detail=requests) == to_multiset(
        ("video", cms_id, "video", *track) for cms_id, track in tracks.items()
    )


def test_co_visits_count_distinct_same_day_viewers(run):
    requests = [at(0, 1, ip) for ip in ("a", "a", "b", "")] + [
        at(0, 9, ip, "learn") for ip in ("a", "a", "b", "c", "")
    ]
    requests += [at(0, cms_id, cms_type="code") for cms_id in range(1, 7)] + [
        at(SECONDS_PER_DAY, 6, "b", "code")
    ]
    expected = [
        (1, "learn", 9, 2),
        *((cms_id + 1, "code", cms_id, 1) for cms_id in range(1, 5)),
    ]
    assert run("top_video_co_visits", visit_detail=requests) == to_multiset(
        ("20240301", 1, *row) for row in expected
    )


def test_site_summary_counts_distinct_visitors_at_each_grain(run):
    requests = [
        at(0),
        at(0, cms_type=None, traffic=None),
        at(0, ip="", cms_type=""),
        at(SECONDS_PER_DAY),
    ]
    assert run("site_summary", visit_detail=requests) == to_multiset(
        [
            ("day_type", "20240301", "video", 1, 1, 100),
            ("day_type", "20240301", "", 2, 1, 100),
            ("day_type", "20240302", "video", 1, 1, 100),
            ("day", "20240301", "*", 3, 1, 200),
            ("day", "20240302", "*", 1, 1, 100),
            ("type", "*", "video", 2, 1, 200),
            ("type", "*", "", 2, 1, 100),
            ("all", "*", "*", 4, 1, 300),
        ]
    )


def test_null_region_maps_to_unknown_and_empty_region_is_preserved(run):
    requests = [
        at(0, city=None),
        at(0, city="未知"),
        at(0, ip="b", city=None),
        at(0, ip=None, city="", traffic=None),
    ]
    expected = [("20240301", "未知", 3, 2, 300, 0.75), ("20240301", "", 1, 0, 0, 0.25)]
    assert run("region_distribution", visit_detail=requests) == to_multiset(expected)


def test_billed_bandwidth_excludes_14_busiest_slots(run):
    requests = [at(300 * slot + 299, traffic=7) for slot in range(2, 17)]
    requests += [
        at(SECONDS_PER_DAY + 300 * slot, traffic=slot) for slot in range(1, 15)
    ] + [at(2 * SECONDS_PER_DAY, traffic=-5)]
    expected = [
        ("20240301", 105, 7, "00:10", 7),
        ("20240302", 105, 14, "01:10", 0),
        ("20240303", -5, 0, "00:05", 0),
    ]
    assert run("peak_bandwidth", visit_detail=requests) == to_multiset(expected)


def test_hour_is_anomalous_only_beyond_five_deviations(run):
    views = [10, 10, 10, 10, 10, 15, 16, 5, 4]
    actual = run(
        "hourly_traffic_anomalies",
        visit_detail=[
            at(n * SECONDS_PER_DAY) for n, pv in enumerate(views) for _ in range(pv)
        ],
    )
    anomaly_labels = {16: "high", 4: "low"}
    expected = [
        (f"2024030{n}", 0, pv, 10.0, 0.0, anomaly_labels.get(pv, "normal"))
        for n, pv in enumerate(views, 1)
    ]
    zero_traffic_rows = [
        (f"2024030{n}", hour, 0, 0.0, 0.0, "normal")
        for n in range(1, 10)
        for hour in range(1, 24)
    ]
    assert actual == to_multiset(expected + zero_traffic_rows)


def test_any_batch_row_overrides_stream_data_for_whole_day(run):
    batch_rows = [at(8 * SECONDS_PER_DAY), at(9 * SECONDS_PER_DAY, cms_id=0)]
    visits = [
        make_visit_event(7199.999),
        make_visit_event(7200),
        make_visit_event(7200, ip=""),
        make_visit_event(7200, cms_id=0),
    ]
    expected = [
        ("20240309", "video", 1, "batch", 1, 1, 100),
        ("20240311", "video", 1, "stream", 2, 1, 200),
    ]
    assert run(
        "batch_stream_merged_view", visit_detail=batch_rows, visit_events=visits
    ) == to_multiset(expected)


def test_batch_and_stream_rules_differ_on_url_suffixes_private_ips_and_invalid_timestamps(
    run,
):
    lines = [
        server_line(url=f"{SITE}code/5"),
        server_line(url=f"{SITE}video/3?t=1"),
        server_line(ip="10.0.0.1"),
    ]
    assert run(
        "batch_stream_rule_gap",
        access_lines=log_lines(*lines, server_line(time="- -"), "cut"),
    ) == to_multiset(
        [
            ("20240310", "video", 0, 1, 0, -1),
            ("20240310", "video", 3, 0, 1, 1),
            ("20240310", "video", 12, 1, 0, -1),
            ("19700101", "video", 12, 1, 0, -1),
        ]
    )


def test_log_line_is_classified_by_first_failed_check(run):
    epoch = "[01/Jan/1970:08:00:00 +0800]"
    lines = [
        server_line(),
        "10.0.0.1 cut",
        server_line("172.31.0.1", epoch),
        server_line("::1", epoch, url="-"),
    ]
    lines += [
        server_line("::1", url=""),
        server_line("256.0.0.1"),
        server_line("172.32.0.1"),
    ]
    outcomes = ["ok", "short", "internal_ip", "bad_time", "no_referer", "invalid_ip"]
    expected = [
        ("a.log", outcome, 1 + (outcome == "ok"), line_number)
        for line_number, outcome in enumerate(outcomes, 1)
    ]
    assert run("log_quality_report", access_lines=log_lines(*lines)) == to_multiset(
        expected
    )


def test_quality_report_counts_received_cleaned_and_published_messages(run):
    payloads = [
        None,
        " ",
        "{",
        json_message(),
        json_message(ip="::1"),
        server_line(url="-"),
        tab_line(),
        "a,b",
    ]
    expected = [
        ("empty", 2, 0, 0),
        ("json", 3, 2, 1),
        ("nginx", 1, 0, 0),
        ("tsv", 1, 1, 1),
        ("csv", 1, 0, 0),
    ]
    assert run(
        "message_quality_report", raw_messages=messages(payloads)
    ) == to_multiset(expected)


def test_json_with_trailing_text_is_rejected(run):
    trailing_text_payloads = [
        payload for payload in MALFORMED_JSON if payload.startswith(json_message())
    ]
    assert len(trailing_text_payloads) == 6
    visits = run(
        "clean_json_messages",
        raw_messages=messages([json_message(), *trailing_text_payloads]),
    )
    assert visits == to_multiset(
        [(0, 0, f"{SITE}video/12", "video", 12, 100, "1.0.0.1", "Given", START_MS)]
    )


def test_visit_is_late_behind_watermark_and_dropped_after_window_closes(run):
    visits = [
        make_visit_event(second, offset=offset)
        for offset, second in enumerate([65, 60, 59])
    ] + [make_visit_event(0, partition=1)]
    counts_by_delay = {
        0: (2, 1),
        1: (2, 1),
        5: (1, 1),
        15: (0, 0),
        60: (0, 0),
        300: (0, 0),
        3600: (0, 0),
    }
    assert run("disorder_tradeoff", visit_events=visits) == to_multiset(
        (delay, 4, *counts) for delay, counts in counts_by_delay.items()
    )


def test_previous_rank_can_be_outside_top_10_and_is_null_after_missing_day(run):
    requests = [at(-1, cms_id) for cms_id in range(1, 13)] + [
        at(0, 12),
        at(0, 12),
        at(0, -3),
        at(2 * SECONDS_PER_DAY, 12),
    ]
    first_day_rows = [
        ("20240229", cms_id, 1, cms_id, 0, None) for cms_id in range(1, 11)
    ]
    later_rows = [
        ("20240301", 12, 2, 1, 1, 12),
        ("20240301", -3, 1, 2, 0, None),
        ("20240303", 12, 1, 1, 0, None),
    ]
    invalid_date_row = detail_row(time="2024-02-30 00:00:00")
    assert run(
        "video_rank_changes", visit_detail=[*requests, invalid_date_row]
    ) == to_multiset(first_day_rows + later_rows)


def test_leaderboards_keep_top_20_and_break_ties_by_id(run):
    requests = [at(0, cms_id) for cms_id in range(22)] + [
        at(SECONDS_PER_DAY, 21, traffic=None),
        at(0, 5, cms_type="Video"),
    ]
    by_hits = [
        ("times", 1, 21, 2),
        *(("times", cms_id + 1, cms_id, 1) for cms_id in range(1, 20)),
    ]
    by_bytes = [("traffics", cms_id, cms_id, 100) for cms_id in range(1, 21)]
    assert run("video_leaderboard", visit_detail=requests) == to_multiset(
        by_hits + by_bytes
    )


def test_serving_key_is_listed_until_expiry(run):
    key_ttls = [
        ("realtime:a", 0),
        ("realtime:b", 0),
        ("realtime:b", 1),
        ("realtime:b", 1999),
        ("realtime:c", 5000),
    ]
    entries = [
        (key, str(n), "hash", 1, DEFAULT_NOW_MS + ttl_ms)
        for n, (key, ttl_ms) in enumerate(key_ttls)
    ]
    entries += [
        ("realtime:c", "", "hash", 1, None),
        ("Realtime:d", "", "string", 1, None),
    ]
    expected = [("realtime:b", "hash", 2, 1), ("realtime:c", "hash", 2, -1)]
    assert run("serving_key_listing", serving_entries=entries) == to_multiset(expected)


def test_top_members_break_score_ties_in_reverse_lexicographic_order(run):
    key = "realtime:topn:video:x"
    entries = [
        (key, str(member), "zset", 1 + (member == 1), None) for member in range(1, 13)
    ]
    entries += [
        (key, "expired", "zset", 9, DEFAULT_NOW_MS),
        (key, "other", "hash", 9, None),
    ]
    expected = [
        (key, rank, member, 1 + (rank == 1))
        for rank, member in enumerate([*"198765432", "12"], 1)
    ]
    assert run("serving_top_members", serving_entries=entries) == to_multiset(expected)


def test_region_activity_recomputes_regions_from_ip_and_uses_half_open_windows(run):
    visits = [
        make_visit_event(0, ip="1.0.0.10"),
        make_visit_event(299.999, 0, "1.0.0.10"),
        make_visit_event(300, ip="::1"),
        make_visit_event(300, ip=""),
    ]
    boundary_ms = START_MS + 300_000
    expected = [
        (START_MS, boundary_ms, "Town", 2, 1, 200),
        (boundary_ms, boundary_ms + 300_000, "未知", 1, 1, 100),
    ]
    assert run(
        "stream_region_activity", visit_events=visits, ip_ranges=IP_RANGES
    ) == to_multiset(expected)


def test_drift_distinguishes_stale_from_unbacked_reports_and_detects_duplicate_keys(
    run,
):
    stored_rows = [
        ("video", "20240301", 1),
        ("video_traffic", "20240301", 100),
        ("video_traffic", "20240301", 7),
    ]
    stored_rows += [
        ("article", "20240301", 1),
        ("article", "20240101", 1),
        ("code", "20240302", 1),
    ]
    reports = [
        (report, day, 1, None, None, amount, None)
        for report, day, amount in stored_rows
    ]
    drift = run(
        "stored_report_drift",
        stored_reports=reports,
        visit_detail=[at(0), at(SECONDS_PER_DAY, cms_id=0)],
    )
    assert {row[:2]: row[-1] for row in drift} == {
        ("video", "20240301"): "ok",
        ("video_traffic", "20240301"): "doubled",
        ("video_city", "20240301"): "missing",
        ("ip", "20240301"): "missing",
        ("article", "20240301"): "stale",
        ("code", "20240302"): "stale",
        ("article", "20240101"): "unbacked",
    }


def test_format_log_job_handles_fields_with_and_without_tabs(run):
    expected = [("2024-03-10 22:00:00", url, "100", "1.0.0.1") for url in ("a", "a\tb")]
    assert run(
        "format_log_job",
        access_lines=log_lines(server_line(url="a"), server_line(url="a\tb")),
    ) == to_multiset(expected)
