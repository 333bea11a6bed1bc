"""Tests for the batch jobs and their stores, covering load counts and overwrite semantics.

All log lines, including the corrupted ones, are synthetic.
"""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, raise_error, when

from footfall import Site, schemas
from footfall.plans import derived_tables, loading, reporting
from footfall.plans.loading import (
    DetailTarget,
    LoadCounts,
    RejectedLineError,
    RejectPolicy,
)
from footfall.sources import text
from footfall.sources.day_tables import read_detail, write_day_partitions
from footfall.sources.report_stores import DatabaseReportStore, FolderReportStore
from tests.support import (
    SITE,
    to_multiset,
    detail_row,
    make_df,
    make_lines_df,
    collect_rows,
    server_line,
    tab_line,
    text_lines,
)

DAY_9 = "2024-03-09 12:00:00"
DAY_10 = "2024-03-10 12:00:00"


@pytest.fixture(params=["folder", "database"])
def store(request, spark, tmp_path):
    if request.param == "folder":
        return FolderReportStore(spark, str(tmp_path / "reports"))
    return DatabaseReportStore(request.getfixturevalue("database"))


def test_reads_lines_from_file_directory_or_glob(spark, tmp_path):
    (tmp_path / "web1").mkdir()
    (tmp_path / "web1" / "a.log").write_text("one\n\n省\n", "utf-8")
    (tmp_path / "b.txt").write_text("two")
    assert collect_rows(text.read_lines(spark, f"{tmp_path}/b.txt")) == [("two",)]
    assert to_multiset(text.read_lines(spark, f"{tmp_path}/*/*.log")) == to_multiset(
        [("one",), ("",), ("省",)]
    )
    assert text.read_lines(spark, str(tmp_path)).count() == 4


def test_format_logs_overwrites_output_and_counts_every_line(spark, tmp_path):
    output_dir = tmp_path / "formatted"
    loading.format_logs(
        make_lines_df(spark, [server_line(ip="9.9.9.9")]), str(output_dir)
    )
    lines = make_lines_df(
        spark, [server_line(), server_line(), server_line(url="-"), "cut"]
    )
    counts = loading.format_logs(
        lines,
        str(output_dir),
        Site(time_zone="UTC"),
        RejectPolicy(str(tmp_path / "bad")),
    )

    assert counts == LoadCounts(read=4, dropped=1, rejected=1, stored=2)
    assert text_lines(output_dir) == [tab_line(time="2024-03-10 14:00:00")] * 2
    assert text_lines(tmp_path / "bad") == ["cut"]


def test_formatted_text_round_trips_unless_field_contains_separator(spark, tmp_path):
    assert (
        loading.format_logs(
            make_lines_df(spark, [server_line(url="", ip="")]), str(tmp_path)
        ).garbled
        == 0
    )
    assert collect_rows(text.read_formatted(spark, str(tmp_path))) == [
        ("2024-03-10 22:00:00", "", "100", "")
    ]

    # The corrupted fields are synthetic test data.
    lines = [
        server_line(url="a\tb"),
        server_line(ip="a\rb"),
        server_line(ip="\t", url="-"),
        server_line() + "\t",
    ]
    assert loading.format_logs(make_lines_df(spark, lines), str(tmp_path)).garbled == 2


def test_load_reads_each_line_once_when_writing_rejects(spark, ip_ranges, tmp_path):
    read_count = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize([tab_line(), "cut"], 1).map(
        lambda line: (read_count.add(1) or line,)
    )
    lines = spark.createDataFrame(rdd, schemas.LINES)
    reject_policy = RejectPolicy(str(tmp_path / "bad"))
    counts = loading.load_detail(
        lines, ip_ranges, DetailTarget(str(tmp_path / "detail")), rejects=reject_policy
    )
    assert (read_count.value, counts.stored, text_lines(tmp_path / "bad")) == (
        2,
        1,
        ["cut"],
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    for name in ("a", "b"):
        (tmp_path / name).write_text("\n".join(map(str, range(1, 501))))
    lines = text.read_file_lines(session, {"nginx": str(tmp_path)}).select(
        "line_no", "line"
    )
    assert to_multiset(lines) == to_multiset(
        [(line_no, str(line_no)) for line_no in range(1, 501)] * 2
    )


def test_masked_copy_of_unclustered_rows_writes_one_file_per_day(spark, tmp_path):
    detail_df = make_df(
        spark, [detail_row(time=DAY_9), detail_row(time=DAY_10)] * 20, schemas.DETAIL
    ).repartition(4)
    derived_tables.write_masked_detail(detail_df, str(tmp_path))
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_fail_on_reject_preserves_previous_output(spark, tmp_path):
    loading.format_logs(
        make_lines_df(spark, [server_line()]),
        str(tmp_path),
        rejects=RejectPolicy(fail=True),
    )
    with pytest.raises(RejectedLineError, match="cut"):
        loading.format_logs(
            make_lines_df(spark, ["cut"]),
            str(tmp_path),
            rejects=RejectPolicy(fail=True),
        )
    assert text_lines(tmp_path) == [tab_line()]


def test_load_overwrites_only_affected_day_partitions(spark, ip_ranges, tmp_path):
    target = DetailTarget(str(tmp_path))
    loading.load_detail(
        make_lines_df(spark, [tab_line(DAY_9), tab_line(DAY_10)]), ip_ranges, target
    )
    (unchanged_file,) = tmp_path.glob("log_day=20240309/*.parquet")

    for _ in range(2):
        redelivered = [
            tab_line(DAY_10, traffic="7"),
            tab_line(DAY_10, traffic="7"),
            tab_line(DAY_9, traffic="x"),
        ]
        counts = loading.load_detail(
            make_lines_df(spark, redelivered), ip_ranges, target
        )
        stored_df = read_detail(spark, target.folder).select("log_day", "traffic")
        assert counts == LoadCounts(
            read=3, dropped=0, rejected=1, stored=2, days=["20240310"]
        )
        assert to_multiset(stored_df) == to_multiset(
            [("20240309", 100), ("20240310", 7), ("20240310", 7)]
        )
    assert pq.read_metadata(unchanged_file).row_group(0).column(0).compression == "GZIP"

    loading.load_detail(
        make_lines_df(spark, [tab_line(DAY_10)]),
        ip_ranges,
        replace(target, replace_all=True),
    )
    assert read_detail(spark, target.folder).count() == 1


def test_load_does_not_overwrite_partitions_outside_only_days(
    spark, ip_ranges, tmp_path
):
    write_day_partitions(
        make_df(spark, [detail_row(time=DAY_9)] * 2, schemas.DETAIL), str(tmp_path)
    )
    lines = make_lines_df(
        spark, [tab_line(DAY_9), tab_line(DAY_9, traffic="x"), tab_line(DAY_10)]
    )
    counts = loading.load_detail(
        lines, ip_ranges, DetailTarget(str(tmp_path), only_days=["20240310"])
    )
    assert counts == LoadCounts(
        read=3, dropped=1, rejected=1, stored=1, days=["20240310"]
    )
    assert read_detail(spark, str(tmp_path), ["20240309"]).count() == 2


def test_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            loading.format_logs(make_lines_df(spark, [server_line()]), str(path))
    with pytest.raises(FileExistsError):
        write_day_partitions(
            make_df(spark, [detail_row()], schemas.DETAIL),
            str(tmp_path),
            replace_all=True,
        )
    assert [path.read_text() for path in tmp_path.iterdir()] == ["keep me"]


def test_load_reports_counts_when_no_rows_are_written(spark, ip_ranges, tmp_path):
    lines = make_lines_df(
        spark, ["cut", server_line(traffic="-"), server_line(url="-")]
    )
    counts = loading.load_access_logs(lines, ip_ranges, DetailTarget(str(tmp_path)))
    assert counts == LoadCounts(read=3, dropped=1, rejected=2, stored=0)


def test_failed_write_preserves_existing_partitions(spark, tmp_path):
    original_df = make_df(
        spark, [detail_row(time=DAY_9), detail_row(time=DAY_10)], schemas.DETAIL
    )
    write_day_partitions(original_df, str(tmp_path))
    failing_expr = (
        when(col("log_day") == "20240310", raise_error("disk full"))
        .otherwise(0)
        .cast("long")
    )
    with pytest.raises(Exception, match="disk full"):
        write_day_partitions(
            original_df.repartition(2, "log_day").withColumn("traffic", failing_expr),
            str(tmp_path),
        )
    assert to_multiset(read_detail(spark, str(tmp_path))) == to_multiset(original_df)


def test_direct_load_matches_two_stage_load_and_csv_restore(spark, ip_ranges, tmp_path):
    lines = make_lines_df(
        spark,
        [
            server_line(),
            server_line(url=f"{SITE}find/?q=a,b"),
            server_line(url="", time="- -"),
        ],
    )
    direct_dir, staged_dir, restored_dir = (
        str(tmp_path / name) for name in ("direct", "staged", "restored")
    )
    csv_dir = str(tmp_path / "csv")
    formatted_dir = str(tmp_path / "formatted")

    loading.load_access_logs(
        lines,
        ip_ranges,
        DetailTarget(direct_dir, csv_dir),
        formatted_folder=formatted_dir,
    )
    loading.load_detail(
        text.read_lines(spark, formatted_dir), ip_ranges, DetailTarget(staged_dir)
    )
    loading.restore_detail(
        text.read_day_lines(spark, csv_dir), DetailTarget(restored_dir)
    )

    expected = to_multiset(read_detail(spark, direct_dir))
    assert expected.total() == 3
    assert (
        to_multiset(read_detail(spark, staged_dir))
        == to_multiset(read_detail(spark, restored_dir))
        == expected
    )
    assert to_multiset(read_detail(spark, csv_dir, file_format="csv")) == expected


def test_in_place_region_refresh_is_idempotent(spark, ip_ranges, tmp_path):
    detail_dir = str(tmp_path)
    write_day_partitions(
        make_df(
            spark,
            [detail_row(city=city) for city in ("North", "Old", None)],
            schemas.DETAIL,
        ),
        detail_dir,
    )
    assert (
        derived_tables.write_refreshed_regions(
            read_detail(spark, detail_dir), ip_ranges, detail_dir
        )
        == 2
    )
    assert (
        derived_tables.write_refreshed_regions(
            read_detail(spark, detail_dir), ip_ranges, detail_dir
        )
        == 0
    )
    assert (
        collect_rows(read_detail(spark, detail_dir)) == [detail_row(city="North")] * 3
    )


def test_rollup_is_overwritten_and_read_by_grain_and_day(spark, tmp_path):
    for times in ([DAY_9, DAY_10], [DAY_10, "2024-03-10 13:00:00"]):
        detail_df = make_df(
            spark, [detail_row(time=time) for time in times], schemas.DETAIL
        )
        derived_tables.write_content_rollup(detail_df, str(tmp_path))
    daily_df = derived_tables.read_content_rollup(spark, str(tmp_path), grain="day")
    assert to_multiset(daily_df.select("period_label", "pv", "uv")) == to_multiset(
        [("2024-03-09", 1, 1), ("2024-03-10", 2, 1)]
    )
    assert (
        derived_tables.read_content_rollup(
            spark, str(tmp_path), "hour", "20240310"
        ).count()
        == 2
    )


def test_refresh_overwrites_day_in_all_tables_including_empty_reports(spark, store):
    initial_rows = [
        detail_row(cms_type, 1, time)
        for cms_type in ("video", "code")
        for time in (DAY_9, DAY_10)
    ]
    reporting.refresh_reports(make_df(spark, initial_rows, schemas.DETAIL), store)
    other_day_rows = to_multiset(store.read("20240309"))
    assert other_day_rows.total() == 5

    corrected_df = make_df(
        spark,
        [detail_row("article", cms_id, DAY_10) for cms_id in (9, 9, 3, 2)],
        schemas.DETAIL,
    )
    for _ in range(2):
        reporting.refresh_reports(corrected_df, store, ["20240310"], n=2)
        assert to_multiset(store.read()) == other_day_rows + to_multiset(
            [
                ("article", "20240310", 9, None, None, 2, None),
                ("article", "20240310", 2, None, None, 1, None),
                ("ip", "20240310", None, None, "1.0.0.1", 4, None),
            ]
        )

    reporting.refresh_reports(corrected_df, store, ["20240309"])
    assert (
        collect_rows(store.read("20240309"))
        == collect_rows(store.read("20240310", ["video"]))
        == []
    )


def test_failed_database_write_raises_and_rolls_back(spark, database):
    store = DatabaseReportStore(database)
    reporting.refresh_reports(make_df(spark, [detail_row()], schemas.DETAIL), store)
    original_rows = to_multiset(store.read())
    database.run_transaction(
        ['ALTER TABLE day_ip_access_topn_stat ADD CHECK ("times" < 2)']
    )

    with pytest.raises(Py4JJavaError, match="check constraint"):
        reporting.refresh_reports(
            make_df(spark, [detail_row()] * 2, schemas.DETAIL), store
        )
    assert to_multiset(store.read()) == original_rows
    assert (
        database.read("SYS.SYSTABLES")
        .filter(col("TABLENAME").contains("STAGE"))
        .isEmpty()
    )


def test_deduplicates_rows_staged_twice_by_task_retry(spark, database):
    report = ("video_city", "20240310", 1, "南, 省", None, 5, 1)
    store = DatabaseReportStore(database)
    duplicated_df = make_df(spark, [report, report], schemas.REPORTS)
    store.replace_days(duplicated_df, duplicated_df)
    assert collect_rows(store.read()) == [report]


def test_database_table_supports_append_and_overwrite(spark, database):
    long_url_df = make_df(spark, [detail_row(url="x" * 8000)], schemas.DETAIL)
    database.append(long_url_df, "detail")
    database.append(long_url_df, "detail")
    assert database.read("detail").count() == 2
    database.overwrite(long_url_df, "detail")
    assert to_multiset(database.read("detail")) == to_multiset(long_url_df)


def test_nightly_job_produces_same_reports_after_interruption_between_stages(
    spark, ip_ranges, tmp_path
):
    lines = make_lines_df(spark, [server_line()] * 3)
    target = DetailTarget(str(tmp_path / "detail"))
    store = FolderReportStore(spark, str(tmp_path / "reports"))
    write_day_partitions(
        make_df(spark, [detail_row(time=DAY_9)], schemas.DETAIL), target.folder
    )
    loading.load_access_logs(lines, ip_ranges, target)

    reporting.run_nightly(lines, ip_ranges, target, store)
    assert to_multiset(
        store.read().select("report", "log_day", "amount")
    ) == to_multiset(
        (report, "20240310", amount)
        for report, amount in {
            "video": 3,
            "video_city": 3,
            "video_traffic": 300,
            "ip": 3,
        }.items()
    )
