"""Test the request log, profile, keyed table, day close and feed health jobs against plain Python references.

All log lines, including the malformed ones, are synthetic.
"""

import math
import re
from collections import Counter
from datetime import datetime, timedelta, timezone

from footfall import schemas
from footfall.analytics.profiles import profiles
from footfall.plans import derived_tables
from footfall.queries import audits, batch_jobs, inputs, live_jobs
from footfall.queries.batch_jobs_sql import BATCH_ETL_JOB
from footfall.queries.live_jobs_sql import LAND_VISITS_BY_DAY
from tests.odd_dataset import write_dataset
from tests.support import (
    START_MS,
    to_multiset,
    detail_row,
    make_df,
    group_by_key,
    is_item_visit,
    physical_plan,
    run_sql,
    read_table_rows,
)

COMMON_LOG_PATTERN = r'(W) W W \[([^"]+)\] "(W) (W) W" (\d{3}) (\d{1,18}|-)'
LOG_PATTERNS = {
    "tomcat": COMMON_LOG_PATTERN,
    "nginx": COMMON_LOG_PATTERN + r' "[^"]*" "([^"]*)" W "([^"]*)" "[^"]*" (W) W W (W)',
}
EPOCH = datetime.fromtimestamp(0, timezone.utc)


def parse_time_strict(text, time_format):
    try:
        timestamp = datetime.strptime(text, time_format)
    except ValueError:
        return None
    return timestamp if timestamp.strftime(time_format) == text else None


def reference_requests(data_dir):
    for row in read_table_rows(data_dir, "access_lines"):
        match = re.fullmatch(
            LOG_PATTERNS.get(row.log_type, "(?!)").replace("W", '[^ "]+'),
            row.line,
            re.ASCII,
        )
        if match and (timestamp := parse_time_strict(match[2], "%d/%b/%Y:%H:%M:%S %z")):
            (
                ip,
                _,
                method,
                target,
                status,
                size,
                referer,
                user_agent,
                upstream,
                latency_seconds,
            ) = (*match.groups(), *[None] * 4)[:10]
            day = timestamp.astimezone(timezone(timedelta(hours=8))).strftime("%Y%m%d")
            latency_ms = (
                round(float(latency_seconds) * 1000)
                if re.fullmatch(r"[0-9]{1,9}\.[0-9]{3}", latency_seconds or "")
                else None
            )
            source_fields = (
                row.log_file,
                row.line_no,
                row.log_type,
                day,
                int(timestamp.timestamp()) * 1000,
                ip,
            )
            http_fields = (
                method,
                target.split("?")[0],
                int(status),
                int(size.strip("-") or 0),
            )
            yield *source_fields, *http_fields, referer, user_agent, upstream, latency_ms


def test_request_log_job_loads_all_well_formed_lines(spark, datasets):
    expected = to_multiset(reference_requests(datasets / "sf0.01"))
    assert (
        to_multiset(batch_jobs.request_log_job(spark, str(datasets / "sf0.01")))
        == expected
        != to_multiset([])
    )


def test_line_must_fully_match_its_log_format(spark, tmp_path):
    tomcat_line = '::1 - me [10/Mar/2024:13:30:00 -0030] "GET ?q HTTP/2" 099 -'
    nginx_line = f'{tomcat_line} "" "a b" - "" "-" - - - 12.050'
    malformed_lines = [
        f"{nginx_line} ",
        nginx_line.replace(" me", "  me"),
        nginx_line.replace("10/Mar", "30/Feb"),
        nginx_line.replace("099", "99"),
    ]
    lines = [
        ("tomcat", tomcat_line),
        ("nginx", nginx_line),
        ("nginx", nginx_line[:-1]),
        ("tomcat", nginx_line),
        ("other", tomcat_line),
    ]
    lines += [("nginx", line) for line in [*malformed_lines, tomcat_line]]
    write_dataset(
        tmp_path,
        {
            "access_lines": [
                ("a.log", line_no, *line) for line_no, line in enumerate(lines, 1)
            ]
        },
    )
    common_fields = ("20240310", START_MS, "::1", "GET", "", 99, 0)
    assert to_multiset(batch_jobs.request_log_job(spark, str(tmp_path))) == to_multiset(
        [
            ("a.log", 1, "tomcat", *common_fields, None, None, None, None),
            ("a.log", 2, "nginx", *common_fields, "a b", "", "-", 12_050),
            ("a.log", 3, "nginx", *common_fields, "a b", "", "-", None),
        ]
    )


def test_service_health_has_exact_percentiles(spark, datasets):
    samples, expected = [], []
    for (
        *_,
        time_ms,
        _,
        method,
        path,
        status,
        _,
        _,
        _,
        upstream,
        latency_ms,
    ) in reference_requests(datasets / "sf0.01"):
        subjects = [
            ("endpoint", f"{method} {path}"),
            *[("upstream", upstream)] * (upstream not in (None, "-")),
        ]
        samples += [
            ((time_ms // 3_600_000 * 3_600_000, *subject), status // 100, latency_ms)
            for subject in subjects
        ]
    for key, rows in group_by_key(samples, lambda sample: sample[0]).items():
        status_counts, latencies = Counter(
            status_class for _, status_class, _ in rows
        ), sorted(latency_ms for *_, latency_ms in rows if latency_ms is not None)
        percentiles = [
            (
                latencies[math.ceil(percent * len(latencies) / 100) - 1]
                if latencies
                else None
            )
            for percent in (50, 95, 99, 100)
        ]
        expected.append(
            (
                *key,
                len(rows),
                status_counts[4],
                status_counts[5],
                len(latencies),
                *percentiles,
            )
        )
    assert to_multiset(
        audits.service_health_report(spark, str(datasets / "sf0.01"))
    ) == to_multiset(expected)


def reference_profiles(data_dir):
    requests = [
        row
        for row in read_table_rows(data_dir, "visit_detail")
        if row.ip and row.log_time >= "1971"
    ]
    requests = [
        row for row in requests if parse_time_strict(row.log_time, "%Y-%m-%d %H:%M:%S")
    ]
    for ip, rows in group_by_key(requests, lambda row: row.ip).items():
        times = [row.log_time for row in rows]
        latest_city = min(
            "未知" if row.city is None else row.city
            for row in rows
            if row.log_time == max(times)
        )
        item_counts = Counter(
            (row.cms_type, row.cms_id) for row in rows if is_item_visit(row)
        )
        top_item = min(
            item_counts, key=lambda item: (-item_counts[item], item), default=("", 0)
        )
        totals = (
            len({time[:10] for time in times}),
            len(rows),
            sum(row.traffic or 0 for row in rows),
        )
        yield ip, min(times), max(times), *totals, latest_city, len(
            item_counts
        ), *top_item


def test_profiles_match_reference_and_merge_is_idempotent(spark, odd_dataset, tmp_path):
    expected = to_multiset(reference_profiles(odd_dataset))
    detail_df = inputs.detail(spark, str(odd_dataset))
    assert (
        to_multiset(batch_jobs.visitor_profile_job(spark, str(odd_dataset))) == expected
    )
    for batch_df in (detail_df, detail_df.filter("log_day = '20240310'")):
        derived_tables.merge_into_profiles(batch_df, str(tmp_path))
    assert to_multiset(derived_tables.read_profiles(spark, str(tmp_path))) == expected


def test_profiles_include_duplicate_rows_and_visitors_without_items(spark, tmp_path):
    first_seen = "2024-03-09 08:00:00"
    last_seen = "2024-03-10 22:00:00"
    rows = [
        *[detail_row("video", 2, first_seen, "a")] * 2,
        detail_row("code", 9, first_seen, "a", traffic=None),
        detail_row("code", 9, last_seen, "a", city="South"),
        (*detail_row(None, 3, last_seen, "a", city="East")[:-1], "20240301"),
        detail_row("video", None, last_seen, "b", city=None),
        detail_row("", 0, last_seen, "b", city=None),
        detail_row(ip=None),
        detail_row(ip=""),
    ]
    write_dataset(tmp_path, {"visit_detail": rows})
    expected = [
        ("a", first_seen, last_seen, 2, 5, 400, "East", 2, "code", 9),
        ("b", last_seen, last_seen, 1, 2, 200, "未知", 0, "", 0),
    ]
    assert to_multiset(
        batch_jobs.visitor_profile_job(spark, str(tmp_path))
    ) == to_multiset(expected)


def test_profiles_per_item_aggregation_shuffles_only_hit_counts(spark):
    summaries_df = make_df(
        spark,
        [("a", "video", 1, 0, 0, "North", 1, 100, "20240310")],
        schemas.VISITOR_DAYS,
    )
    item_aggregates = re.findall(
        r"keys=\[[^\]]*cms_id[^\]]*\], functions=\[([^\]]*)\]",
        physical_plan(profiles(summaries_df)),
    )
    assert {re.sub(r"#\d+L?", "", functions) for functions in item_aggregates} == {
        "partial_sum(hits)",
        "sum(hits)",
    }


def test_keyed_tables_load_deduplicates_by_key_and_reports_rejection_reasons(
    spark, tmp_path
):
    day, city = "2024-03-10", "省" * 50
    rows_with_status = [
        ("video", day, 1, None, None, 5, None, "loaded"),
        ("video", f"{day} ", 1, None, None, 5, None, "invalid"),
        ("code", day, 1, None, None, 5, None, "conflict"),
        ("code", day, 1, None, None, 5, None, "conflict"),
        ("code", day, 1, None, None, 6, None, "conflict"),
        ("article", day, None, None, None, 5, None, "invalid"),
        ("ip", "", None, None, "", 5, None, "loaded"),
        ("video_city", day, 1, city, None, 5, 1, "loaded"),
        ("video_city", day, 1, city, None, 9, None, "invalid"),
        ("video_city", day, 1, f"{city}x", None, 5, 1, "invalid"),
        ("video_city", day, 1, "North", None, 5, 1, "conflict"),
        ("video_city", day, 1, "North", None, 5, 2, "conflict"),
        ("Video", day, 1, "North", "1.0.0.1", 5, 1, "invalid"),
    ]
    duplicates = [("video", day, 1, "North", "1.0.0.1", 5, 3)] * 2001
    write_dataset(
        tmp_path,
        {"stored_reports": [row[:-1] for row in rows_with_status] + duplicates},
    )
    expected = rows_with_status + [(*rows_with_status[0][:-1], "repeat")] * len(
        duplicates
    )
    assert to_multiset(
        batch_jobs.keyed_tables_load_job(spark, str(tmp_path))
    ) == to_multiset(expected)


def test_close_day_overwrites_only_closed_partition_with_log_rows(spark, odd_dataset):
    queries = (BATCH_ETL_JOB, LAND_VISITS_BY_DAY, "FROM visit_detail")
    etl_rows, landed_rows, existing_rows = (
        run_sql(odd_dataset, sql)[1] for sql in queries
    )
    expected = [row for row in etl_rows if row[-1] == "20240310"] + [
        row for row in existing_rows + landed_rows if row[-1] != "20240310"
    ]
    assert to_multiset(
        live_jobs.close_day_job(
            spark, str(odd_dataset), closing_ms=START_MS + 2_000_000
        )
    ) == to_multiset(expected)


def test_feed_health_accounts_for_every_message(spark, data_dir):
    def get_arrival_ms(row):
        return (row.arrived_at.replace(tzinfo=timezone.utc) - EPOCH) // timedelta(
            milliseconds=1
        )

    events_by_partition_minute = group_by_key(
        read_table_rows(data_dir, "visit_events"),
        lambda row: (row.partition_no, get_arrival_ms(row) // 60_000),
    )
    expected, last_active_minute = [], {}
    for (partition, minute), rows in sorted(events_by_partition_minute.items()):
        all_lags = [
            get_arrival_ms(row) - row.time_ms for row in rows if row.time_ms > 0
        ]
        valid_lags = [lag for lag in all_lags if lag >= -60_000]
        counts = (
            len(rows),
            len(rows) - len(all_lags),
            len(all_lags) - len(valid_lags),
            len(valid_lags),
            sum(lag > 5000 for lag in valid_lags),
        )
        idle_minutes, last_active_minute[partition] = (
            minute - last_active_minute.get(partition, minute - 1) - 1,
            minute,
        )
        expected.append(
            (
                partition,
                minute * 60_000,
                *counts,
                max(valid_lags, default=None),
                idle_minutes,
            )
        )
    assert to_multiset(live_jobs.feed_health_job(spark, str(data_dir))) == to_multiset(
        expected
    )
