"""Tests for the physical plan properties required to run at scale."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from footfall import schemas
from footfall.analytics import audits, reconciliation, visitors
from footfall.metrics.counts import OnlineVisitors, PageViews
from footfall.operators import cleaning, quality, reports
from footfall.operators.joins import (
    _find_hot_key_hashes,
    prefilter_by_keys,
    skew_safe_join,
)
from footfall.operators.ranking import with_global_row_number
from footfall.operators.salting import (
    SALT,
    replicate_per_salt,
    salts_in_use,
    with_group_totals,
    with_salt,
)
from footfall.sources import files
from footfall.sources.dataset import read_table
from footfall.sources.day_tables import read_detail, write_day_partitions
from footfall.sources.report_stores import FolderReportStore
from footfall.sources.serving_stores import FolderServingStore
from footfall.workspace import IterationCheckpointer, materialize, get_shared_folder
from tests.support import (
    to_multiset,
    detail_row,
    make_df,
    physical_plan,
    collect_rows,
    count_shuffle_rows,
    corrupt_files,
)


@pytest.fixture
def table(spark, odd_dataset):
    return lambda name: read_table(spark, str(odd_dataset), name)


def test_daily_reports_prune_other_day_partitions(spark, tmp_path):
    rows = [
        detail_row(time="2024-03-09 12:00:00"),
        detail_row(time="2024-03-10 12:00:00"),
    ]
    write_day_partitions(make_df(spark, rows, schemas.DETAIL), str(tmp_path))
    corrupt_files(tmp_path / "log_day=20240309")
    assert (
        reports.daily_reports(read_detail(spark, str(tmp_path)), "20240310").count()
        == 4
    )


def test_read_detail_lists_only_requested_partitions(spark, tmp_path):
    days = ["20240309", "20240310", "", "a/b%20 =c"]
    write_day_partitions(
        make_df(spark, [(*detail_row()[:-1], day) for day in days], schemas.DETAIL),
        str(tmp_path),
    )
    selected_df = read_detail(spark, str(tmp_path), [*days[1:], "absent"])
    assert len(selected_df.inputFiles()) == 3 and to_multiset(
        selected_df.select("log_day")
    ) == to_multiset((day,) for day in days[1:])
    assert read_detail(spark, str(tmp_path), ["absent"]).isEmpty()


def test_audits_and_sessions_scan_input_once(table):
    assert (
        physical_plan(audits.summarize_message_quality(table("raw_messages"))).count(
            "FileScan"
        )
        == 1
    )
    assert (
        physical_plan(
            reconciliation.compare_cleaning_rules(table("access_lines"))
        ).count("FileScan")
        == 1
    )
    assert not any(
        "visit_detail" in path
        for path in visitors.sessions(table("visit_detail")).inputFiles()
    )


def test_visit_is_replicated_only_to_containing_windows():
    assert [
        len(tally.keys()) for tally in (*PageViews().tallies, *OnlineVisitors().tallies)
    ] == [1, 1, 5]


def test_report_store_read_prunes_other_partitions(spark, tmp_path):
    store = FolderReportStore(spark, str(tmp_path))
    rows = [
        (name, day, 1, None, None, 5, None)
        for name in ("video", "code")
        for day in ("20240309", "20240310")
    ]
    store.load(make_df(spark, rows, schemas.REPORTS))
    corrupt_files(tmp_path / "report=code")
    corrupt_files(tmp_path / "report=video" / "log_day=20240309")
    assert collect_rows(store.read("20240310", ["video"])) == [rows[1]]


def test_top_content_prunes_columns_and_limits_before_shuffle(table):
    plan = physical_plan(reports.top_content(table("visit_detail"), "video"))
    assert "EqualTo(cms_type,video)" in plan
    assert "ReadSchema: struct<cms_type:string,cms_id:bigint,log_day:string>" in plan
    assert "partial_count" in plan
    assert "row_number(), 10, Partial" in plan


def test_cleaning_parses_each_message_once_without_shuffle(table):
    visits_df = quality.filter_accepted_visits(
        cleaning.clean_mixed_messages(table("raw_messages"), table("ip_ranges"))
    )
    plan = physical_plan(visits_df)
    assert plan.count("from_json") == 1
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


def test_latest_windows_push_down_time_filter(table):
    pushed_filters = physical_plan(
        OnlineVisitors().newest(table("visit_events"), 1)
    ).partition("PushedFilters")[2]
    assert "GreaterThanOrEqual(time_ms,1710" in pushed_filters


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_plain_join_with_and_without_broadcast(spark, how):
    df = make_df(
        spark,
        [(key, index) for index, key in enumerate([1] * 20 + [2, 3, None])],
        "key long, at long",
    )
    lookup_df = make_df(
        spark,
        [(1, "a"), (2, "b"), (2, "c"), (4, "d"), (None, "e")],
        "key long, name string",
    )
    broadcast_join_df, shuffle_join_df = (
        skew_safe_join(df.repartition(5), lookup_df, ["key"], how, limit_bytes=limit)
        for limit in (1000, 100)
    )

    assert (
        to_multiset(broadcast_join_df)
        == to_multiset(shuffle_join_df)
        == to_multiset(df.join(lookup_df, "key", how))
    )
    assert "BroadcastHashJoin" in physical_plan(broadcast_join_df)
    assert "Broadcast" not in physical_plan(shuffle_join_df)


def test_hot_key_is_spread_across_partitions_when_lookup_exceeds_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(3200, numPartitions=32).withColumn(
        "key", floor(col("id") / 3100)
    )
    joined_df = skew_safe_join(df, session.range(2).toDF("key"), ["key"], limit_bytes=0)
    assert (
        max(
            count
            for _, count in collect_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 1600
    )


def test_large_lookup_replicates_only_hot_keys(spark):
    df = spark.range(9000).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    )
    assert _find_hot_key_hashes(df, ["key"]) == [
        spark.range(1).select(xxhash64("id")).first()[0]
    ]
    assert "SortMergeJoin" in physical_plan(
        skew_safe_join(df, spark.range(9).toDF("key"), ["key"], limit_bytes=0)
    )


@pytest.mark.parametrize(
    "keys, limit, most_others", [(0, 10**6, 0), (1000, 10**6, 400), (1000, 4000, 4000)]
)
def test_prefilter_has_no_false_negatives_at_any_filter_size(
    spark, keys, limit, most_others
):
    df = spark.range(20_000).selectExpr("id DIV 100 AS a", "id % 100 AS b", "id")
    lookup_df = df.filter(col("id") < keys).drop("id")
    retained_ids = sorted(
        row.id for row in prefilter_by_keys(df, lookup_df, ["a", "b"], limit).collect()
    )
    assert (
        retained_ids[:keys] == list(range(keys))
        and len(retained_ids) <= keys + most_others
    )


def test_salting_spreads_hot_key_without_replicating_single_row_group(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(3001).withColumn("key", floor(col("id") / 3000))
    totals_df = with_group_totals(
        df, ["key"], F.count("*").alias("size"), spread_by="id"
    )
    assert to_multiset(totals_df.select("key", "size")) == to_multiset(
        [(0, 3000)] * 3000 + [(1, 1)]
    )
    assert (
        max(
            count
            for _, count in collect_rows(
                totals_df.groupBy(spark_partition_id()).count()
            )
        )
        < 1500
    )
    replicated_df = replicate_per_salt(
        with_salt(df, "id").groupBy("key").agg(salts_in_use())
    )
    assert to_multiset(replicated_df.groupBy("key").agg(F.count(SALT))) == to_multiset(
        [(0, 64), (1, 1)]
    )


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark, "doubling")
    first_df = checkpointer.advance(spark.range(3))
    superseded_files = first_df.inputFiles()
    assert to_multiset(
        checkpointer.advance(first_df.select((col("id") * 2).alias("id")))
    ) == to_multiset([(0,), (2,), (4,)])
    assert superseded_files and not any(
        files.exists(spark, path) for path in superseded_files
    )


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    numbered_df = with_global_row_number(
        session.range(1000, numPartitions=7), [desc("id")]
    )
    assert sorted(collect_rows(numbered_df)) == [
        (row_number, 1000 - row_number) for row_number in range(1, 1001)
    ]


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        folder in path for path in materialize(spark.range(3), "numbers").inputFiles()
    )


@pytest.fixture
def small_partitions(spark):
    """Return a session with AQE size thresholds lowered to simulate cluster-scale partitions with a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    return session


def test_ttl_refresh_of_large_serving_key_is_spread_across_partitions(
    small_partitions, tmp_path
):
    def make_members_df(start_id, amount):
        column_exprs = (
            "'huge' AS store_key",
            "string(id) AS field_name",
            "'zset' AS kind",
            f"{amount}L AS amount",
        )
        return small_partitions.range(start_id, start_id + 20_000).selectExpr(
            *column_exprs
        )

    store = FolderServingStore(
        small_partitions, str(tmp_path), ttl_seconds=60, clock=lambda: 0
    )
    store.load(make_members_df(0, 1).withColumn("expires_ms", lit(5).cast("long")))
    store.upsert(make_members_df(10_000, 2), "first")
    entries = collect_rows(
        store.read().select("amount", "expires_ms", spark_partition_id(), "field_name")
    )
    assert to_multiset(entry[:2] for entry in entries) == to_multiset(
        [(1, 60_000)] * 10_000 + [(2, 60_000)] * 20_000
    )
    partition_ids = [entry[2] for entry in entries]
    assert max(map(partition_ids.count, set(partition_ids))) < len(entries) / 2


def test_small_serving_keys_need_one_shuffle_to_merge_and_none_after_compaction(
    small_partitions, tmp_path
):
    column_exprs = (
        "string(id) AS store_key",
        "'' AS field_name",
        "'string' AS kind",
        "id AS amount",
    )
    store = FolderServingStore(small_partitions, str(tmp_path), clock=lambda: 0)
    store.load(
        small_partitions.range(100).selectExpr(*column_exprs, "5L AS expires_ms")
    )
    store.upsert(small_partitions.range(50, 1050).selectExpr(*column_exprs), "first")
    assert count_shuffle_rows(store.read()) <= 100 + 2 * 1000
    store.compact()
    assert count_shuffle_rows(store.read()) == 0
