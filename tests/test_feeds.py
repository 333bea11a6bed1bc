"""Tests for topics and their producer and consumer jobs."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from footfall import schemas
from footfall.operators.cleaning import read_encoded_visits
from footfall.plans import feeds, live, loading
from footfall.sources import files, topics
from footfall.sources.day_tables import (
    compact_day_partitions,
    read_detail,
    write_day_partitions,
)
from footfall.sources.history_tables import FolderHistory
from footfall.sources.serving_stores import FolderServingStore
from footfall.sources.topics import LATEST, FolderTopic, KafkaTopic
from footfall.streaming.runs import Mode, StreamRun
from tests.support import (
    START_MS,
    add_file,
    arrival_time,
    to_multiset,
    detail_row,
    make_visit_event,
    make_df,
    json_message,
    make_lines_df,
    messages,
    collect_rows,
    server_line,
)


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoints"), Mode.CATCH_UP)


def visit_stream(spark, source_dir, *events):
    add_file(source_dir, events, schemas.VISIT_EVENTS)
    return spark.readStream.schema(schemas.VISIT_EVENTS).parquet(str(source_dir))


def test_collector_publishes_each_line_once_across_restarts(spark, run, tmp_path):
    log_dirs = {"nginx": tmp_path / "web", "tomcat": tmp_path / "app"}
    topic = FolderTopic(spark, str(tmp_path / "feed"))
    for log_dir in log_dirs.values():
        log_dir.mkdir()

    (log_dirs["nginx"] / "1.log").write_text("same\nsame\n\n 省 \n", "utf-8")
    feeds.start_log_collection(
        spark, {log_type: str(path) for log_type, path in log_dirs.items()}, topic, run
    ).awaitTermination()
    (log_dirs["tomcat"] / "1.log").write_bytes(b"same\na\rb\n")
    feeds.start_log_collection(
        spark,
        {log_type: str(path) for log_type, path in reversed(log_dirs.items())},
        topic,
        run,
    ).awaitTermination()

    expected = [("nginx", line) for line in ("same", "same", "", " 省 ")] + [
        ("tomcat", "same"),
        ("tomcat", "a\rb"),
    ]
    assert to_multiset(topic.read().select("log_type", "payload")) == to_multiset(
        expected
    )


def test_collector_ingests_late_file_with_old_mtime(spark, run, tmp_path):
    log_dir = tmp_path / "web"
    topic = FolderTopic(spark, str(tmp_path / "feed"))
    log_dir.mkdir()
    for name, mtime in (("new", START_MS / 1000), ("old", 1)):
        (log_dir / name).write_text(name)
        os.utime(log_dir / name, (mtime, mtime))
        feeds.start_log_collection(
            spark, {"nginx": str(log_dir)}, topic, run
        ).awaitTermination()
    assert to_multiset(topic.read().select("payload")) == to_multiset(
        [("new",), ("old",)]
    )


def test_cleaning_skips_invalid_messages_and_resumes_from_checkpoint(
    spark, ip_ranges, run, tmp_path
):
    raw = FolderTopic(spark, str(tmp_path / "raw"))
    cleaned = FolderTopic(spark, str(tmp_path / "cleaned"))
    # The malformed messages are synthetic.
    for batch in (
        [server_line(), "{\x00", None, server_line(ip="::1")],
        [server_line(), json_message(cmsId=5), ",,,"],
    ):
        add_file(tmp_path / "raw", messages(batch), schemas.MESSAGES)
        feeds.start_cleaning(raw, ip_ranges, cleaned, run).awaitTermination()
    assert to_multiset(
        read_encoded_visits(cleaned.read()).select("cms_id")
    ) == to_multiset([(12,), (12,), (5,)])


def test_latest_starting_offsets_apply_only_to_first_run(spark, run, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "raw"))
    run = replace(run, starting=LATEST)
    archive = FolderHistory(spark, str(tmp_path / "archive"))
    offset_history = FolderHistory(spark, str(tmp_path / "at"))
    new_partition_message = (1, 0, arrival_time(0), "new")
    for batch in (
        messages(["old", "old"]),
        messages([None, ""], 7),
        [*messages(["new"], 20), new_partition_message],
    ):
        add_file(tmp_path / "raw", batch, schemas.MESSAGES)
        feeds.start_archiving(topic, archive, offset_history, run).awaitTermination()

    archived_df = archive.read(schemas.MESSAGES).drop("arrived_at")
    assert to_multiset(archived_df) == to_multiset(
        [(0, 7, None), (0, 8, ""), (0, 20, "new"), (1, 0, "new")]
    )
    assert to_multiset(
        topics.get_latest_offsets(offset_history.read(schemas.OFFSETS))
    ) == to_multiset([(0, 20), (1, 0)])


def test_quality_gate_writes_accepted_and_rejected_visits_to_separate_partitions(
    spark, run, tmp_path
):
    for batch in (
        [make_visit_event(0, 1), make_visit_event(0, 0)],
        [make_visit_event(0, 3, ip="10.0.0.1")],
    ):
        visits = visit_stream(spark, tmp_path / "visits", *batch)
        feeds.start_quality_gate(
            visits, str(tmp_path / "gated"), run, check_id=True
        ).awaitTermination()

    passed_df, failed_df = (
        spark.read.parquet(f"{tmp_path}/gated/gate={status}")
        for status in ("passed", "failed")
    )
    assert [row.cms_id for row in passed_df.collect()] == [1]
    assert to_multiset(failed_df.select("cms_id", "verdict")) == to_multiset(
        [(0, "bad_id"), (3, "internal_ip")]
    )


def test_landing_partitions_by_event_date_including_late_visits(spark, run, tmp_path):
    detail_dir = str(tmp_path / "detail")
    for batch in (
        [make_visit_event(7199.9), make_visit_event(7200), make_visit_event(0, ip="")],
        [make_visit_event(7199.9)],
    ):
        feeds.start_landing(
            visit_stream(spark, tmp_path / "visits", *batch), detail_dir, run
        ).awaitTermination()
    assert to_multiset(
        read_detail(spark, detail_dir).select("log_day", "log_time")
    ) == to_multiset(
        [("20240310", "2024-03-10 23:59:59")] * 2
        + [("20240311", "2024-03-11 00:00:00")]
    )


def test_batch_loaded_table_supports_landing_daily_close_and_compaction(
    spark, ip_ranges, run, tmp_path, caplog
):
    def land_visits(*events):
        feeds.start_landing(
            visit_stream(spark, tmp_path / "visits", *events), detail_dir, run
        ).awaitTermination()

    detail_dir = str(tmp_path / "detail")
    out_of_range_event = (*make_visit_event(0, 9)[:-1], START_MS * 10**6)
    write_day_partitions(
        make_df(
            spark,
            [detail_row(time="2024-03-09 12:00:00"), detail_row()],
            schemas.DETAIL,
        ),
        detail_dir,
    )
    (untouched_file,) = tmp_path.glob("detail/log_day=20240309/*.parquet")
    land_visits(make_visit_event(0, 2), make_visit_event(7200, 3))
    for day in ("20240310", "20240311"):
        loading.close_day(
            make_lines_df(spark, [server_line()]), ip_ranges, detail_dir, day
        )
    land_visits(make_visit_event(0, 4), make_visit_event(7200, 5), out_of_range_event)

    assert (
        compact_day_partitions(spark, detail_dir) == 1
        and untouched_file.exists()
        and len(read_detail(spark, detail_dir).inputFiles()) == 3
    )
    expected = [("20240309", 1), ("20240310", 12), ("20240311", 3), ("20240311", 5)]
    assert to_multiset(
        read_detail(spark, detail_dir).select("log_day", "cms_id")
    ) == to_multiset(expected)
    assert to_multiset(
        run.set_aside(spark, "landing").read(schemas.VISITS).select("cms_id")
    ) == to_multiset([(4,), (9,)])
    assert "2 visits of closed days or beyond the calendar" in caplog.text


def test_landing_recovers_from_partial_write_without_duplicates(
    spark, run, tmp_path, monkeypatch
):
    def move_then_fail(*args):
        original_move(*args)
        raise OSError("connection lost")

    detail_dir = str(tmp_path / "detail")
    original_move = files.move
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="connection lost"
    ):
        patch.setattr(files, "move", move_then_fail)
        visits = visit_stream(
            spark,
            tmp_path / "visits",
            make_visit_event(0, 1),
            make_visit_event(7200, 2),
        )
        feeds.start_landing(visits, detail_dir, run).awaitTermination()
    feeds.start_landing(
        visit_stream(spark, tmp_path / "visits", make_visit_event(0, 3)),
        detail_dir,
        run,
    ).awaitTermination()
    assert to_multiset(read_detail(spark, detail_dir).select("cms_id")) == to_multiset(
        [(1,), (2,), (3,)]
    )


def test_rejects_table_whose_commit_log_would_hide_new_partitions(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="commit log"):
        write_day_partitions(
            make_df(spark, [detail_row()], schemas.DETAIL), str(tmp_path)
        )


def test_late_subscriber_reads_only_new_messages_from_streaming_and_batch_producers(
    spark, run, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    log_dir = tmp_path / "logs"
    archive = FolderHistory(spark, str(tmp_path / "archive"))
    offset_history = FolderHistory(spark, str(tmp_path / "at"))
    log_dir.mkdir()
    for label in ("old", "new"):
        (log_dir / label).write_text(f"{label}\n{label}")
        feeds.start_log_collection(
            spark, {"nginx": str(log_dir)}, topic, run
        ).awaitTermination()
        topic.publish(make_df(spark, [(label, "")], "payload string, msg_key string"))
        feeds.start_archiving(
            topic, archive, offset_history, replace(run, starting=LATEST)
        ).awaitTermination()
    archived_df = archive.read(schemas.TOPIC_MESSAGES).select(
        "payload", "msg_key", "log_type"
    )
    assert to_multiset(archived_df) == to_multiset(
        [("new", None, "nginx"), ("new", None, "nginx"), ("new", "", None)]
    )
    assert topic.read().select("partition_no", "offset_no").distinct().count() == 6


@pytest.mark.parametrize(("restamp", "first_time_ms"), [(False, START_MS), (True, 42)])
def test_republishes_export_keyed_by_ip(spark, tmp_path, restamp, first_time_ms):
    lines = make_lines_df(
        spark,
        [
            "u,video,1,2, a ,North,2024-03-10 22:00:00",
            "u,video,x,2,b,North",
            "u,video,1,2,c",
        ],
    )
    topic = FolderTopic(spark, str(tmp_path / "cleaned"))
    assert feeds.republish_export(lines, topic, send_time_ms=42, restamp=restamp) == 2
    published_df = read_encoded_visits(topic.read()).select(
        "msg_key", "cms_id", "time_ms"
    )
    assert to_multiset(published_df) == to_multiset(
        [("a", 1, first_time_ms), ("b", 0, 42)]
    )


def test_streaming_pipeline_emits_closed_windows_and_resumes_after_restart(
    spark, ip_ranges, tmp_path
):
    raw = FolderTopic(spark, str(tmp_path / "raw"))
    cleaned = FolderTopic(spark, str(tmp_path / "cleaned"))
    store = FolderServingStore(spark, str(tmp_path / "store"))
    run = StreamRun(str(tmp_path / "c"), trigger_seconds=0)

    def start_pipeline():
        return live.start_pipeline(
            raw,
            ip_ranges,
            cleaned,
            live.build_serving_outputs(),
            live.MetricSinks(store),
            run,
        )

    def process_all_available(pipeline):
        for query in pipeline.queries:
            query.processAllAvailable()

    add_file(
        tmp_path / "raw", messages([server_line(ip="200.0.0.9")]), schemas.MESSAGES
    )
    with start_pipeline() as pipeline:
        add_file(
            tmp_path / "raw",
            messages([server_line(), json_message()], 1),
            schemas.MESSAGES,
        )
        process_all_available(pipeline)
    assert store.read().isEmpty()

    backlog = [json_message(ip="1.0.0.2"), json_message(time=START_MS + 70_000)]
    add_file(tmp_path / "raw", messages(backlog, 3), schemas.MESSAGES)
    with start_pipeline() as pipeline:
        process_all_available(pipeline)
    assert sorted(collect_rows(store.read().drop("expires_ms"))) == [
        ("realtime:online:2024-03-10_22:01", "", "string", 2),
        ("realtime:pv:uv:video:12:2024-03-10_22:01", "pv", "hash", 3),
        ("realtime:pv:uv:video:12:2024-03-10_22:01", "uv", "hash", 2),
        ("realtime:topn:video:2024-03-10_22:01", "12", "zset", 3),
    ]


def test_kafka_options_include_topic_and_starting_offsets(spark):
    topic = KafkaTopic(spark, "broker:9092", "visits", {"maxOffsetsPerTrigger": "10"})
    common_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "maxOffsetsPerTrigger": "10",
    }
    reader_options = {
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "includeHeaders": "true",
    }
    assert topic.read_options(LATEST) == common_options | reader_options | {
        "subscribe": "visits",
        "startingOffsets": "latest",
    }
    assert topic.read_options(START_MS)["startingTimestamp"] == str(START_MS)
    assert "maxOffsetsPerTrigger" in replace(topic, options={}).read_options(LATEST)
    assert topic.write_options() == common_options | {"topic": "visits"}


def test_kafka_records_convert_to_and_from_messages(spark):
    # The second value is intentionally invalid UTF-8.
    headers = [[("other", b"x"), ("log_type", b"nginx")], [], None]
    values = ("省".encode(), b"a\xff", None)
    keys = (b"k", b"", None)
    records = [
        (3, 9, arrival_time(0), *record) for record in zip(values, keys, headers)
    ]
    schema = "partition int, offset long, timestamp timestamp, value binary, key binary"
    schema += ", headers array<struct<key: string, value: binary>>"
    messages_df = topics.from_kafka_records(make_df(spark, records, schema))
    assert messages_df.dtypes == make_df(spark, [], schemas.TOPIC_MESSAGES).dtypes
    assert [row[3:] for row in collect_rows(messages_df)] == [
        ("省", "k", "nginx"),
        ("a�", "", None),
        (None, None, None),
    ]

    tagged_df = make_df(
        spark,
        [("line", "1.0.0.1", "nginx")],
        "payload string, msg_key string, log_type string",
    )
    assert topics.to_kafka_records(tagged_df).first().asDict(recursive=True) == {
        "value": "line",
        "key": "1.0.0.1",
        "headers": [{"key": "log_type", "value": b"nginx"}],
    }
