"""End-to-end CLI tests, from log files to printed output."""

import shlex

import pytest

from footfall import cli, schemas
from footfall.cli import options
from footfall.queries.catalog import QUERIES
from footfall.sources.day_tables import read_detail, write_day_partitions
from footfall.sources.topics import FolderTopic
from tests.support import (
    START_MS,
    add_file,
    to_multiset,
    detail_row,
    make_visit_event,
    make_df,
    json_message,
    messages,
    collect_rows,
    server_line,
)

PREFIX = "https://learn.test/"
# Synthetic access log. The last line is intentionally malformed.
LINES = [
    server_line(url=f"{PREFIX}video/7"),
    server_line(url=f"{PREFIX}video/7?t=1", ip="1.0.0.2"),
    server_line(url=f"{PREFIX}code/8", time="[10/Mar/2024:22:00:30 +0800]"),
    server_line(url="-"),
    "cut short",
]


@pytest.fixture
def footfall(spark, tmp_path, capsys):
    """Provide a CLI runner that returns stdout. ``@`` expands to a temp directory containing logs and IP ranges."""
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "access.log").write_text("\n".join(LINES))
    (tmp_path / "ranges.txt").write_text("1.0.0.0|1.0.0.255|Land|0|North|Town|Fibre")

    def run_command(command):
        cli.main(shlex.split(command.replace("@", f"{tmp_path}/")))
        return capsys.readouterr().out

    return run_command


def parse_printed_rows(output):
    """Parse the last table in ``output`` into rows of cells, excluding the header."""
    rows = output.split("+\n")[-2].splitlines()[:-1]
    return [[cell.strip() for cell in row.split("|")[1:-1]] for row in rows]


def test_every_command_prints_help(capsys):
    for command in cli.COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([command.action.__name__.replace("_", "-"), "--help"])
        assert command.action.__doc__.split()[0] in capsys.readouterr().out


def test_batch_pipeline_stage_by_stage(footfall, spark, tmp_path):
    assert "read=5, dropped=1, rejected=1, stored=3" in footfall(
        "format-logs --input @logs/*.log --output @tsv"
    )
    load_output = footfall(
        f"load-detail --input @tsv --ip-ranges @ranges.txt --site-prefix {PREFIX} --detail @d --csv-copy @csv --show"
    )
    assert "cms_id: long" in load_output and len(parse_printed_rows(load_output)) == 3

    footfall(
        "daily-reports --detail @csv --format csv --days 20240310 --reports @reports"
    )
    report_output = footfall(
        "show-reports --reports @reports --day 20240310 --names video_city"
    )
    assert parse_printed_rows(report_output) == [
        ["video_city", "20240310", "7", "North", "NULL", "1", "1"]
    ]
    assert {
        row[-1]
        for row in parse_printed_rows(
            footfall("audit-reports --detail @d --reports @reports")
        )
    } == {"ok"}

    footfall("restore-detail --input @csv --detail @restored")
    assert to_multiset(read_detail(spark, f"{tmp_path}/restored")) == to_multiset(
        read_detail(spark, f"{tmp_path}/d")
    )
    assert footfall("republish --input @csv --cleaned @topic") == "3 messages sent\n"


def test_nightly_job_writes_to_database_with_custom_time_zone(footfall, database_url):
    site_args = f"--site-prefix {PREFIX} --time-zone Pacific/Auckland"
    footfall(
        f"nightly --input @logs --ip-ranges @ranges.txt {site_args} --detail @d --reports {database_url}"
    )
    footfall(f"backfill-reports --detail @d --reports {database_url}")
    report_output = footfall(
        f"show-reports --reports {database_url} --day 20240311 --names ip"
    )
    assert parse_printed_rows(report_output) == [
        ["ip", "20240311", "NULL", "NULL", "1.0.0.1", "2", "NULL"]
    ]


def test_derived_tables(footfall, spark, tmp_path):
    footfall(
        f"load-logs --input @logs --ip-ranges @ranges.txt --site-prefix {PREFIX} --detail @d"
    )
    (tmp_path / "ranges.txt").write_text("1.0.0.1|1.0.0.1|Land|0|North|Town|Fibre")
    assert (
        footfall("refresh-regions --detail @d --ip-ranges @ranges.txt --output @d")
        == "1 rows changed region\n"
    )

    footfall("mask-detail --detail @d --output @masked")
    assert collect_rows(
        read_detail(spark, f"{tmp_path}/masked").select("ip").distinct()
    ) == [("1.0.0.0",)]
    assert "rows=6" in footfall("rollup --detail @d --days 20240310 --output @rollup")
    assert "rows=3" in footfall(
        "profile-visitors --detail @d --days 20240310 --output @visitors"
    )
    footfall("sketch-regions --detail @d --output @sketches")
    assert ["20240310", "North", "2", "1"] in parse_printed_rows(
        footfall("weekly-regions --sketches @sketches")
    )


def test_streaming_pipeline_from_log_files_to_dashboards(
    footfall, spark, tmp_path, database_url
):
    run_args = "--checkpoints @checkpoints --mode backlog"
    footfall(f"collect-logs --watch nginx=@logs --raw @raw {run_args}")
    pipeline_args = (
        f"--raw @raw --cleaned @cleaned --ip-ranges @ranges.txt --site-prefix {PREFIX}"
    )
    footfall(
        f"live-chain {pipeline_args} --store @store --history {database_url} {run_args}"
    )
    footfall(f"clean-stream {pipeline_args} {run_args}")
    assert FolderTopic(spark, f"{tmp_path}/cleaned").read().count() == 3

    key = "realtime:pv:uv:video:7:2024-03-10_22:01"
    assert parse_printed_rows(
        footfall(f"show-store --store @store --view page-views --prefix {key}")
    )[0][-2:] == ["2", "2"]
    assert [
        row[1]
        for row in parse_printed_rows(
            footfall("show-store --store @store --view online")
        )
    ] == ["2"] * 5
    for view, measures in {
        "page-views": ["8", "1", "1"],
        "rankings": ["7", "2", "1"],
        "online": ["2"],
    }.items():
        (latest_row,) = parse_printed_rows(
            footfall(f"show-history --history {database_url} --view {view} --limit 1")
        )
        assert latest_row[-len(measures) :] == measures

    footfall(f"archive-topic --topic @cleaned --output @archive {run_args}")
    footfall("recompute-metrics --messages @archive/messages --store @recomputed")
    footfall("compact-store --store @recomputed")
    live_store, recomputed_store = (
        options.open_serving_store(spark, f"{tmp_path}/{name}")
        for name in ("store", "recomputed")
    )
    assert to_multiset(recomputed_store.read().drop("expires_ms")) == to_multiset(
        live_store.read().drop("expires_ms")
    )

    footfall(f"land-visits --cleaned @cleaned --detail @landed {run_args}")
    assert read_detail(spark, f"{tmp_path}/landed", ["20240310"]).count() == 3
    assert footfall("compact-tables --detail @landed") == "1 days compacted\n"
    assert "stored=3" in footfall(
        "close-day --input @logs --ip-ranges @ranges.txt --detail @landed --day 20240310"
    )
    alerts = footfall(
        f"metrics --cleaned @cleaned --outputs burst_alerts --burst-hits 2 {run_args}"
    )
    assert [row[2:] for row in parse_printed_rows(alerts)] == [
        ["1.0.0.1", "2", "200", "3"]
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/checkpoints/history/burst_alerts").count() == 1
    )


def test_loads_requests_and_reports_service_health(footfall, tmp_path):
    (tmp_path / "app.log").write_text(
        '1.0.0.1 - - [10/Mar/2024:22:00:00 +0800] "GET /a?b HTTP/1.1" 503 -'
    )
    assert "rejected=5, stored=1" in footfall(
        "load-requests --input nginx=@logs tomcat=@app.log --requests @requests"
    )
    (row,) = parse_printed_rows(
        footfall("service-health --requests @requests --days 20240310")
    )
    assert row[1:6] == ["endpoint", "GET /a", "1", "0", "1"]


def test_load_reports_deduplicates_and_enforces_unique_keys(
    footfall, tmp_path, database, database_url
):
    add_file(
        tmp_path / "old",
        [("video", "20240310", 1, None, None, 5, None)] * 2,
        schemas.REPORTS,
    )
    for _ in range(2):
        counts = footfall(
            f"load-reports --input @old --reports {database_url} --rejects @bad"
        )
        assert counts == "{'loaded': 1, 'repeat': 1}\n"
    assert database.read("realtime_pv_uv_stat").isEmpty()
    with pytest.raises(Exception, match="duplicate key"):
        database.run_transaction(
            ["INSERT INTO day_video_access_topn_stat VALUES ('20240310', 1, 6)"]
        )


def test_prints_topic_and_audits_late_visits(footfall, spark, tmp_path):
    add_file(
        tmp_path / "topic",
        messages([json_message(time=START_MS + 70_000), json_message()]),
        schemas.MESSAGES,
    )
    run_args = "--checkpoints @checkpoints --mode catch-up"
    footfall(f"print-topic --topic @topic {run_args}")
    footfall(
        f"audit-lateness --cleaned @topic --output @late --disorder-seconds 10 {run_args}"
    )
    late_df = spark.read.parquet(f"{tmp_path}/late")
    assert collect_rows(late_df.select("offset_no", "late_ms", "lost_windows")) == [
        (1, 60_000, 1)
    ]


def test_validates_incoming_visits_and_reports_feed_health(footfall, spark, tmp_path):
    add_file(
        tmp_path / "visits",
        [make_visit_event(0), make_visit_event(1, cms_type="other")],
        schemas.VISIT_EVENTS,
    )
    footfall(
        "gate-visits --visits @visits --output @gate --check-type --checkpoints @checkpoints --mode catch-up"
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/gate/gate=failed").select("verdict")
    ) == [("bad_type",)]
    footfall(
        "watch-feed --visits @visits --output @health --checkpoints @checkpoints --mode backlog"
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/health").select("messages")
    ) == [(2,)]


@pytest.mark.parametrize(
    ("command", "row"),
    [
        ("analyse funnel", ["20240310", "1", "1", "0"]),
        (
            "providers --ip-ranges @ranges.txt",
            ["20240310", "Land", "Fibre", "3", "2", "300"],
        ),
        (
            "referrers --domain other.test",
            ["20240310", "www.example.com", "false", "3", "2", "300"],
        ),
        ("find-robots --labels @labels", ["1.0.0.2", "true", "train", "0.5"]),
        ("recommend --items 1", ["1.0.0.2", "1", "learn", "1", "0.75"]),
        (
            "forecast --start '2024-03-17 22:00' --hours 1",
            ["code", "2024-03-17 22:00:00", "0", "0.0"],
        ),
    ],
)
def test_detail_table_analysis_commands(footfall, spark, tmp_path, command, row):
    requests = [
        detail_row("learn", time="2024-03-10 21:59:00"),
        detail_row(),
        detail_row(ip="1.0.0.2"),
    ]
    write_day_partitions(make_df(spark, requests, schemas.DETAIL), f"{tmp_path}/d")
    add_file(tmp_path / "labels", [("1.0.0.2", True)], schemas.VISITOR_LABELS)
    assert row in parse_printed_rows(footfall(f"{command} --detail @d"))


def test_lists_catalog_queries_and_writes_results(
    footfall, spark, tmp_path, odd_dataset
):
    assert [line.split()[0] for line in footfall("list-queries").splitlines()] == list(
        QUERIES
    )
    footfall(f"query top_code --data {odd_dataset} --output @result")
    assert to_multiset(spark.read.parquet(f"{tmp_path}/result")) == to_multiset(
        QUERIES["top_code"](spark, str(odd_dataset))
    )


def test_parses_servers_topic_and_options_from_kafka_url(spark):
    topic = options.topic(spark, "kafka://a:9092,b:9092/visits?maxOffsetsPerTrigger=10")
    assert (topic.servers, topic.name, topic.options) == (
        "a:9092,b:9092",
        "visits",
        {"maxOffsetsPerTrigger": "10"},
    )
    with pytest.raises(ValueError, match="SERVERS/TOPIC"):
        options.topic(spark, "kafka://a:9092")
