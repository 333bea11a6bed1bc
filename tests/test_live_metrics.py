"""Tests for streaming window metrics: window finalization, late data and restart behavior."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from footfall import schemas
from footfall.metrics import counts, lateness, monitoring
from footfall.plans import live
from footfall.sources.console import ConsolePreviewHistory
from footfall.sources.history_tables import DatabaseHistory, FolderHistory
from footfall.streaming.lateness import start_lateness_audit
from footfall.streaming.metrics import metric_schema, start_metric
from footfall.streaming.progress import logged_progress
from footfall.streaming.runs import Mode, StreamGroup, StreamRun
from tests.support import (
    START_MS,
    add_file,
    to_multiset,
    make_visit_event,
    make_df,
    collect_rows,
    count_shuffle_rows,
    corrupt_files,
)


class MetricHarness:
    """Runs a metric repeatedly from a directory of visit events into a history table."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir / "visits"
        self.run = StreamRun(
            str(base_dir / "checkpoints"), Mode.CATCH_UP, state_partitions=3
        )
        self.history = FolderHistory(spark, str(base_dir / "history"))

    def deliver(self, *events):
        add_file(self.folder, events, schemas.VISIT_EVENTS)
        reader = self.spark.readStream.option("maxFilesPerTrigger", 1)
        return reader.schema(schemas.VISIT_EVENTS).parquet(str(self.folder))

    def process(self, metric, *events, sink=None):
        """Write one input batch, start or resume the query until it catches up, and return the full history."""
        start_metric(
            "metric",
            self.deliver(*events),
            metric,
            self.run,
            sink or self.history.append,
        ).awaitTermination()
        return self.history.read(metric_schema(self.spark, metric))


@pytest.fixture
def feed(spark, tmp_path):
    return MetricHarness(spark, tmp_path)


def sort_by_window_end(df, *columns):
    """Return sorted tuples of the window end (in seconds since ``START_MS``) followed by ``columns``."""
    return sorted(
        ((end - START_MS) // 1000, *rest)
        for end, *rest in collect_rows(df.select("window_end", *columns))
    )


def test_window_is_emitted_once_after_watermark_passes(feed):
    metric = counts.PageViews()
    assert (
        sort_by_window_end(
            feed.process(
                metric,
                make_visit_event(0, ip="a"),
                make_visit_event(59.999, ip="a"),
                make_visit_event(64, ip="a"),
            )
        )
        == []
    )
    assert sort_by_window_end(
        feed.process(metric, make_visit_event(30, ip="b"), make_visit_event(66, ip="")),
        "pv",
        "uv",
    ) == [(60, 3, 2)]

    history_df = feed.process(
        metric, make_visit_event(31, ip="late"), make_visit_event(400)
    )
    assert sort_by_window_end(history_df, "pv", "uv") == [
        (60, 3, 2),
        (120, 2, 1),
        (300, 6, 3),
    ]


def test_late_event_is_counted_only_in_open_windows(feed):
    feed.process(counts.ContentHits(), make_visit_event(10), make_visit_event(130))
    history_df = feed.process(
        counts.ContentHits(), make_visit_event(20), make_visit_event(2000)
    )
    assert sort_by_window_end(history_df, "access_count") == [
        (60, 1),
        (120, 1),
        (180, 3),
        (240, 3),
        (300, 3),
        (360, 1),
        (420, 1),
    ]


def test_dropped_late_event_is_logged(spark, feed, caplog):
    feed.process(counts.ACTIVE_VISITORS, make_visit_event(10), make_visit_event(130))
    with logged_progress(spark):
        feed.process(counts.ACTIVE_VISITORS, make_visit_event(20))
    assert "late visits are missing from 1 counts" in caplog.text


def test_longer_watermark_delay_keeps_windows_open(feed):
    feed.run = replace(feed.run, disorder_seconds=100)
    feed.process(
        counts.ACTIVE_VISITORS, make_visit_event(10, ip="a"), make_visit_event(130)
    )
    history_df = feed.process(
        counts.ACTIVE_VISITORS, make_visit_event(20, ip="b"), make_visit_event(170)
    )
    assert sort_by_window_end(history_df, "online_count") == [(60, 2)]


def test_backlog_flushes_final_windows_and_next_run_resumes(feed):
    metric = counts.HotContent(minutes=1, n=2)
    catch_up_run = feed.run
    feed.run = replace(catch_up_run, mode=Mode.BACKLOG)
    backlog = [
        make_visit_event(3, 7),
        make_visit_event(1, 7),
        make_visit_event(2, 5),
        make_visit_event(2, 9, cms_type="code"),
        make_visit_event(-86_400, 4),
    ]
    expected = [(-86_340, 1, 4), (60, 1, 7), (60, 2, 9)]
    assert (
        sort_by_window_end(feed.process(metric, *backlog), "rank_num", "cms_id")
        == expected
    )

    feed.run = catch_up_run
    assert sort_by_window_end(
        feed.process(metric, make_visit_event(70, 8), make_visit_event(500)),
        "rank_num",
        "cms_id",
    ) == [*expected, (120, 1, 8)]


def test_batch_failing_after_write_is_replayed_without_duplicates(feed):
    def write_then_fail(df, write_id):
        feed.history.append(df, write_id)
        raise OSError("connection lost")

    metric = monitoring.BurstAlerts(threshold=2)
    with pytest.raises(StreamingQueryException, match="connection lost"):
        feed.process(
            metric,
            make_visit_event(1, ip="a"),
            make_visit_event(2, ip="a"),
            make_visit_event(3, ip="b"),
            make_visit_event(70),
            sink=write_then_fail,
        )
    history_df = feed.process(metric, make_visit_event(71), make_visit_event(500))
    assert sort_by_window_end(history_df, "ip", "hits", "site_hits") == [
        (60, "a", 2, 3),
        (120, "1.0.0.1", 2, 2),
    ]


def test_out_of_order_event_merges_sessions_unless_gap_exceeds_timeout(feed):
    feed.run = replace(feed.run, disorder_seconds=1000)
    feed.process(
        monitoring.OnlineSessions(),
        make_visit_event(0),
        make_visit_event(600),
        make_visit_event(900.001),
    )
    sessions_df = feed.process(
        monitoring.OnlineSessions(),
        make_visit_event(300),
        make_visit_event(5000, ip="other"),
    )
    assert sorted(
        (row.start_ms - START_MS, row.end_ms - START_MS, row.hits)
        for row in sessions_df.collect()
    ) == [
        (0, 900_000, 3),
        (900_001, 1_200_001, 1),
    ]


def make_event_with_timestamp(time_ms, arrival_second=0, **fields):
    """Build a visit with event time ``time_ms`` that arrives ``arrival_second`` seconds after ``START_MS``."""
    return *make_visit_event(arrival_second, **fields)[:-1], time_ms


def test_backlog_counts_out_of_range_timestamps_without_blocking_next_run(feed):
    catch_up_run, feed.run = feed.run, replace(feed.run, mode=Mode.BACKLOG)
    out_of_range_events = [
        make_event_with_timestamp(time_ms)
        for time_ms in (START_MS * 10**6, 2**63 - 1, -(2**63))
    ]
    feed.process(counts.ACTIVE_VISITORS, make_visit_event(0), *out_of_range_events)
    feed.run = catch_up_run
    history_df = feed.process(
        counts.ACTIVE_VISITORS, make_visit_event(70), make_visit_event(200)
    )
    window_ends = [
        START_MS + 60_000,
        START_MS + 120_000,
        START_MS * 10**6 + 60_000,
        2**63 - 1,
    ]
    assert to_multiset(history_df.select("window_end", "online_count")) == to_multiset(
        (end, 1) for end in window_ends
    )


def test_future_dated_events_are_quarantined_without_blocking_windows(
    spark, feed, caplog
):
    future_events = [
        make_event_with_timestamp(time_ms)
        for time_ms in (START_MS + 60_001, START_MS * 1000, 2**63 - 1)
    ]
    feed.process(
        counts.ACTIVE_VISITORS,
        make_visit_event(0, ip="a"),
        make_event_with_timestamp(START_MS + 60_000, ip="just in"),
        *future_events,
    )
    history_df = feed.process(
        counts.ACTIVE_VISITORS, make_visit_event(2, ip="b"), make_visit_event(130)
    )
    assert sort_by_window_end(history_df, "online_count") == [(60, 2), (120, 1)]
    quarantined_df = feed.run.set_aside(spark, "metric").read(schemas.VISIT_EVENTS)
    assert to_multiset(quarantined_df) == to_multiset(
        make_df(spark, future_events, schemas.VISIT_EVENTS)
    )
    assert "3 visits dated after their arrival" in caplog.text


@pytest.mark.parametrize(
    "metric",
    [counts.PageViews((1,)), counts.HotContent(minutes=1), monitoring.BurstAlerts(1)],
)
def test_filtered_event_still_advances_watermark(feed, metric):
    assert sort_by_window_end(
        feed.process(
            metric, make_visit_event(0), make_visit_event(600, cms_id=0, ip="")
        )
    ) == [(60,)]


def test_multi_batch_backlog_resumes_after_reduce_and_write_failures(
    spark, feed, monkeypatch
):
    def write_then_fail(df, write_id):
        feed.history.append(df, write_id)
        raise OSError("connection lost")

    def fail_after_two_batches(self, prepared_df, *keys):
        if len(list(rounds_dir.glob("0/counts/*"))) == 2:
            raise OSError("stopped midway")
        return original_reduce(self, prepared_df, *keys)

    metric = counts.PageViews()
    events = make_random_events()
    original_reduce = counts.PageViews.reduce
    feed.run, rounds_dir = (
        replace(feed.run, mode=Mode.BACKLOG),
        feed.folder.parent / "checkpoints/metric/backlog/rounds",
    )
    feed.deliver(*events[:100])
    feed.deliver(*events[100:200])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped midway"
    ):
        patch.setattr(counts.PageViews, "reduce", fail_after_two_batches)
        feed.process(metric, *events[200:290])
    reduced_files = set(rounds_dir.rglob("*.parquet"))
    with pytest.raises(OSError, match="connection lost"):
        feed.process(metric, *events[290:], sink=write_then_fail)

    history_df = feed.process(metric, make_visit_event(9000))
    assert to_multiset(history_df) == to_multiset(
        metric.over(
            make_df(spark, [*events, make_visit_event(9000)], schemas.VISIT_EVENTS)
        )
    )
    assert reduced_files and reduced_files < set(rounds_dir.rglob("*.parquet"))


def test_state_partitions_default_to_shuffle_partitions(spark, feed):
    feed.run = replace(feed.run, state_partitions=None)
    feed.process(counts.ACTIVE_VISITORS, make_visit_event(0))
    partition_dirs = list(
        (feed.folder.parent / "checkpoints/metric/state/0").glob("[0-9]*")
    )
    assert len(partition_dirs) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_feed_health_uses_arrival_time_and_counts_idle_minutes_across_restarts(
    spark, feed
):
    first_batch = [
        make_event_with_timestamp(0),
        make_event_with_timestamp(START_MS * 1000),
        make_event_with_timestamp(START_MS - 5000),
        make_event_with_timestamp(START_MS - 5001),
        make_visit_event(200, partition=1),
    ]
    for batch in (first_batch, [make_visit_event(250), make_visit_event(400)]):
        live.start_feed_health(feed.deliver(*batch), feed.history, feed.run).wait()
    assert to_multiset(feed.history.read(schemas.FEED_HEALTH)) == to_multiset(
        [
            (0, START_MS, 4, 1, 1, 2, 1, 5001, 0),
            (1, START_MS + 180_000, 1, 0, 0, 1, 0, 0, 0),
            (0, START_MS + 240_000, 1, 0, 0, 1, 0, 0, 3),
        ]
    )
    quarantined_df = feed.run.set_aside(spark, "feed_health").read(schemas.VISITS)
    assert collect_rows(quarantined_df.select("time_ms")) == [(START_MS * 1000,)]


def make_random_events():
    rng = random.Random(2)
    field_combinations = [
        (cms_id, ip, cms_type)
        for cms_id in (0, 1, 2)
        for ip in ("a", "b", "", None)
        for cms_type in ("code", "")
    ]
    return [
        make_visit_event(
            rng.choice([0, 60, 1500]) + rng.randrange(400),
            *rng.choice(field_combinations),
        )
        for _ in range(300)
    ]


def test_shared_aggregation_matches_standalone_metrics(spark):
    visits_df = make_df(spark, make_random_events(), schemas.VISIT_EVENTS)
    metrics = (
        counts.PageViews((2, 3)),
        counts.ContentHits(6, 4),
        counts.HotContent(6, 4, 1),
        counts.OnlineVisitors(),
    )
    aggregated_df = counts.SharedCounts(metrics).over(visits_df)
    for metric in metrics:
        assert (
            to_multiset(metric.finish(aggregated_df))
            == to_multiset(metric.over(visits_df))
            != to_multiset([])
        )


def test_shared_counts_batch_and_streaming_paths_match_on_edge_cases_and_duplicates(
    spark,
):
    field_edge_cases = [
        make_visit_event(0, cms_id, ip, cms_type)
        for cms_id in (None, 0, 1)
        for ip in ("a", "", None)
        for cms_type in ("code", None)
    ]
    timestamp_edge_cases = [
        (*make_visit_event(0)[:-1], time_ms)
        for time_ms in (None, -1, 0, 1, 2**63 - 60_000, 2**63 - 1)
    ]
    full_day_events = [make_visit_event(second) for second in range(0, 86_400, 110)]
    visits_df = make_df(
        spark,
        [*field_edge_cases, *timestamp_edge_cases] * 2 + full_day_events,
        schemas.VISIT_EVENTS,
    )
    metrics = (
        counts.PageViews(),
        counts.ContentHits(8, 7),
        counts.HotContent(),
        counts.OnlineVisitors(),
    )
    shared = counts.SharedCounts(metrics)
    assert (
        to_multiset(shared.over(visits_df))
        == to_multiset(shared.condense(shared.accumulate(shared.prepare(visits_df))))
        != to_multiset([])
    )
    assert shared.over(visits_df.limit(0)).isEmpty()


def test_batch_aggregation_expands_sliding_windows_after_shuffle(spark):
    events = [
        make_visit_event(600 + n % 120, n + 1, f"visitor-{n}") for n in range(1000)
    ]
    shared = counts.SharedCounts((counts.HotContent(), counts.OnlineVisitors()))
    assert count_shuffle_rows(
        shared.over(make_df(spark, events, schemas.VISIT_EVENTS))
    ) < 5 * len(events)


@pytest.mark.parametrize(
    "metric",
    [
        counts.SharedCounts(
            (
                counts.PageViews(),
                counts.HotContent(),
                counts.OnlineVisitors(),
                counts.ACTIVE_VISITORS,
            )
        ),
        monitoring.OnlineSessions(minutes=1),
        monitoring.BurstAlerts(threshold=5),
    ],
    ids=lambda metric: type(metric).__name__,
)
def test_streaming_result_matches_batch_across_restarts(spark, feed, metric):
    events = sorted(make_random_events(), key=lambda visit: visit[-1])
    for batch in (events[:70], events[70:250], [*events[250:], make_visit_event(9000)]):
        history_df = feed.process(metric, *batch)
    assert (
        to_multiset(history_df)
        == to_multiset(metric.over(make_df(spark, events, schemas.VISIT_EVENTS)))
        != to_multiset([])
    )


@pytest.mark.parametrize("ends", [1, 4, 100])
def test_latest_windows_are_complete_when_older_events_are_skipped(spark, ends):
    visits_df = make_df(spark, make_random_events(), schemas.VISIT_EVENTS)
    for metric in (counts.PageViews(), counts.OnlineVisitors()):
        all_rows, latest_rows = (
            metric.over(visits_df).collect(),
            metric.newest(visits_df, ends).collect(),
        )
        min_window_end = min(row.window_end for row in latest_rows)
        assert min_window_end <= sorted({row.window_end for row in all_rows})[-ends:][0]
        assert to_multiset(latest_rows) == to_multiset(
            row for row in all_rows if row.window_end >= min_window_end
        )


def test_starting_stream_preserves_session_config(spark, feed):
    original_conf = spark.conf.getAll
    feed.process(counts.ACTIVE_VISITORS, make_visit_event(0))
    assert spark.conf.getAll == original_conf


def test_query_failure_stops_all_queries_in_group(feed):
    def failing_sink(df, write_id):
        raise OSError("connection lost")

    visits_df = feed.deliver(make_visit_event(0), make_visit_event(100))
    run = replace(feed.run, mode=Mode.LIVE, trigger_seconds=0)
    group = StreamGroup(
        lambda: start_metric(
            "sound", visits_df, counts.ACTIVE_VISITORS, run, feed.history.append
        ),
        lambda: start_metric(
            "failing", visits_df, counts.ACTIVE_VISITORS, run, failing_sink
        ),
    )
    with pytest.raises(StreamingQueryException, match="connection lost"):
        group.wait()
    assert not any(query.isActive for query in group.queries)


def test_database_history_stores_local_times_and_ignores_replayed_writes(
    spark, database
):
    views_df = counts.PageViews().over(
        make_df(spark, [make_visit_event(0)], schemas.VISIT_EVENTS)
    )
    for _ in range(2):
        DatabaseHistory(database, "views").append(views_df, "batch-1")
    stored_df = database.read(
        '(SELECT CHAR("window_end") AS ends, "pv" FROM views) AS stored'
    )
    assert sorted(
        (window_end[:19], pv) for window_end, pv in collect_rows(stored_df)
    ) == [
        ("2024-03-10 22:01:00", 1),
        ("2024-03-10 22:05:00", 1),
    ]
    assert to_multiset(
        DatabaseHistory(database, "views").read(views_df.schema)
    ) == to_multiset(views_df)


def test_database_history_creates_indexes_and_quarantines_out_of_range_rows(
    spark, database, caplog
):
    visits = [
        make_visit_event(0, cms_type=cms_type)
        for cms_type in ("video", "video ", "x" * 256)
    ] + [make_event_with_timestamp(2**62)]
    hot_content_df = counts.HotContent(minutes=1).over(
        make_df(spark, visits, schemas.VISIT_EVENTS)
    )
    history = DatabaseHistory(database, "hot")
    for write_id in ("a-1", "a-1", "b-1"):
        history.append(hot_content_df, write_id)
    assert to_multiset(
        history.read(hot_content_df.schema, newest=1).select("cms_type")
    ) == to_multiset([("video",), ("video ",)] * 2)
    assert (
        database.read("hot_set_aside").count() == 4
        and "2 rows do not fit hot" in caplog.text
    )
    indexes_df = database.read(
        "(SELECT conglomeratename FROM sys.sysconglomerates WHERE isindex) AS names"
    )
    assert {(f"HOT_{n}",) for n in range(4)} <= set(collect_rows(indexes_df))


def test_folder_history_compacts_without_data_loss_and_prunes_partitions_on_read(
    spark, tmp_path, capsys
):
    history = FolderHistory(spark, str(tmp_path))
    expected = to_multiset([])
    for batch_id, second in enumerate([-86_400, 0, 60]):
        visits_df = make_df(
            spark,
            [make_visit_event(second, cms_id) for cms_id in range(1, 31)],
            schemas.VISIT_EVENTS,
        )
        views_df = counts.PageViews(sizes=(1,)).over(visits_df)
        ConsolePreviewHistory(history, "views").append(views_df, f"writer-{batch_id}")
        expected += to_multiset(views_df)
    assert "only showing top 20 rows" in capsys.readouterr().out

    assert (history.compact(), history.compact()) == (2, 0)
    assert (
        len(history.read(views_df.schema).inputFiles()) == 2
        and to_multiset(history.read(views_df.schema, newest=61)) == expected
    )
    corrupt_files(tmp_path / "window_day=20240309")
    assert len(history.read(views_df.schema, newest=60).collect()) == 60


def make_out_of_order_events():
    rng = random.Random(1)
    offsets = sorted(rng.sample(range(-50, 900), 300))
    return [
        make_visit_event(
            offset - rng.choice([0, 0, 7, 400]),
            partition=rng.randrange(3),
            offset=offset,
        )
        for offset in offsets
    ]


def reference_watermarks(events):
    max_event_times = {}
    for partition, offset, *_, time_ms in events:
        yield partition, offset, (
            max_event_times[partition] - 5000 if partition in max_event_times else None
        )
        max_event_times[partition] = max(
            max_event_times.get(partition, time_ms), time_ms
        )


@pytest.mark.parametrize("offsets_per_block", [1, 16, 10_000])
def test_watermarks_are_independent_of_offset_block_size(spark, offsets_per_block):
    visits_df = make_df(spark, make_out_of_order_events()[::-1], schemas.VISIT_EVENTS)
    watermarked_df = lateness.with_watermark_ms(
        visits_df, 5000, offsets_per_block=offsets_per_block
    )
    expected = reference_watermarks(make_out_of_order_events())
    assert to_multiset(
        watermarked_df.select("partition_no", "offset_no", "watermark_ms")
    ) == to_multiset(expected)


def test_watermarks_are_consistent_across_batches_restarts_and_replays(spark, feed):
    def select_watermarks(watermarked_df):
        return watermarked_df.select("partition_no", "offset_no", "watermark_ms")

    def write_then_fail(df, write_id):
        feed.history.append(df, write_id)
        raise OSError("connection lost")

    def run_audit(batch, sink=feed.history.append):
        start_lateness_audit(
            "audit", feed.deliver(*batch), select_watermarks, feed.run, sink
        ).awaitTermination()

    events = make_out_of_order_events()
    run_audit(events[:100])
    run_audit(events[100:101])
    with pytest.raises(StreamingQueryException, match="connection lost"):
        run_audit(events[101:200], write_then_fail)
    run_audit(events[200:])

    schema = select_watermarks(make_df(spark, [], schemas.WATERMARKED_VISITS)).schema
    assert to_multiset(feed.history.read(schema)) == to_multiset(
        reference_watermarks(events)
    )
