"""Tests for serving store upserts, expiry and reads."""

import json
import uuid

import pytest
from pyspark.sql.functions import expr

from footfall import Site, schemas
from footfall.metrics import serving
from footfall.metrics.counts import PageViews
from footfall.sources.serving_stores import FolderServingStore, RedisServingStore
from tests.support import START_MS, to_multiset, make_visit_event, make_df

ENTRY_SCHEMA = "store_key string, field_name string, kind string, amount long"


class FakeClock:
    now_ms = 0

    def __call__(self):
        return self.now_ms


@pytest.fixture
def clock():
    return FakeClock()


@pytest.fixture
def store(spark, tmp_path, clock):
    return FolderServingStore(spark, str(tmp_path), ttl_seconds=10, clock=clock)


def test_upsert_overwrites_fields_and_refreshes_key_ttl(spark, store, clock):
    store.upsert(
        make_df(
            spark,
            [("k", "1", "zset", 5), ("k", "2", "zset", 6), ("old", "", "string", 7)],
            ENTRY_SCHEMA,
        ),
        "z",
    )
    clock.now_ms = 4_000
    for _ in range(2):
        store.upsert(make_df(spark, [("k", "1", "zset", 1)], ENTRY_SCHEMA), "a")

    refreshed_rows = [("k", "1", "zset", 1, 14_000), ("k", "2", "zset", 6, 14_000)]
    assert to_multiset(store.read()) == to_multiset(
        [*refreshed_rows, ("old", "", "string", 7, 10_000)]
    )
    clock.now_ms = 10_000
    assert to_multiset(store.read()) == to_multiset(refreshed_rows)


def test_compaction_preserves_unexpired_entries_and_allows_later_upserts(
    spark, store, clock, tmp_path
):
    stored_rows = [
        ("gone", "", "string", 1, 5),
        ("forever", "", "string", 2, None),
        ("k", "uv", "hash", 3, None),
    ]
    store.load(make_df(spark, stored_rows, schemas.SERVING_ENTRIES))
    clock.now_ms = 5
    store.upsert(make_df(spark, [("k", "pv", "hash", 4)], ENTRY_SCHEMA), "first")
    before_compaction = to_multiset(store.read())

    store.compact()
    assert (
        to_multiset(store.read())
        == to_multiset(spark.read.parquet(f"{tmp_path}/2/snapshot"))
        == before_compaction
    )
    store.upsert(make_df(spark, [("k", "pv", "hash", 9)], ENTRY_SCHEMA), "second")
    assert to_multiset(store.read()) == to_multiset(
        [stored_rows[1], ("k", "uv", "hash", 3, 10_005), ("k", "pv", "hash", 9, 10_005)]
    )


@pytest.mark.parametrize("huge_keys", ["false", "true", "store_key <=> 'k'"])
def test_merge_handles_nulls_and_duplicates_identically_for_small_and_large_keys(
    spark, huge_keys
):
    retained_rows = [
        ("k", "2", "zset", 2),
        ("k", "2", "zset", 2),
        ("k", None, "zset", 3),
        (None, "1", "zset", 4),
    ]
    new_rows = [("k", "1", None, None), ("k", None, "zset", 6), (None, "1", "zset", 7)]
    unchanged_rows = [("other", "", "string", 8, None)] * 2 + [
        ("lasting", "a", "hash", 9, 5)
    ]
    stored_rows = (
        [("k", "1", "zset", 1, 5)] * 2
        + [(*entry, 99) for entry in retained_rows]
        + unchanged_rows
    )
    upsert_rows = [
        *((*entry, 20) for entry in new_rows),
        ("k", "3", "zset", 5, 10),
        ("lasting", "b", "hash", 9, None),
    ]
    input_dfs = (
        make_df(spark, rows, schemas.SERVING_ENTRIES)
        for rows in (stored_rows, upsert_rows)
    )

    refreshed_rows = [
        (*entry, 20) for entry in (*retained_rows, *new_rows, ("k", "3", "zset", 5))
    ]
    assert to_multiset(
        serving.merge_entries(*input_dfs, expr(huge_keys))
    ) == to_multiset([*refreshed_rows, *unchanged_rows, upsert_rows[-1]])


def test_incomplete_compaction_is_ignored(spark, store, tmp_path):
    store.upsert(make_df(spark, [("k", "", "string", 1)], ENTRY_SCHEMA), "first")
    (tmp_path / "1" / "snapshot").mkdir(parents=True)
    assert store.read().count() == 1


def test_page_views_round_trip_through_store(spark, store):
    site = Site(time_zone="Europe/Paris")
    views_df = PageViews().over(
        make_df(
            spark,
            [make_visit_event(250, ip="a"), make_visit_event(251, ip="a")],
            schemas.VISIT_EVENTS,
        )
    )
    store.upsert(serving.page_view_entries(views_df, site), "first")

    key = "realtime:pv:uv:video:1:2024-03-10_15:05"
    window_end_ms = START_MS + 300_000
    expected = [
        (key, "video", 1, window_end_ms, 1, 2, 1),
        (f"{key}:5m", "video", 1, window_end_ms, 5, 2, 1),
    ]
    assert to_multiset(serving.read_page_views(store.read(), 0, site)) == to_multiset(
        expected
    )


def test_redis_upsert_sends_one_write_per_entry_and_one_expire_per_key(spark, tmp_path):
    class RecordingClient:
        """Fake Redis client that runs on the executors and writes each request's commands to a separate file."""

        def __init__(self):
            self.pending = []

        def __enter__(self):
            return self

        def __exit__(self, *exc_info):
            assert not self.pending

        def pipeline(self, transaction):
            return self

        def execute(self):
            (tmp_path / uuid.uuid4().hex).write_text(json.dumps(self.pending))
            self.pending = []

        def __getattr__(self, command):
            return lambda *args: self.pending.append([command, *args])

    entries = [("h", "pv", "hash", 1), ("z", "12", "zset", 2), ("s", "", "string", 3)]
    RedisServingStore(RecordingClient).upsert(
        make_df(spark, entries, ENTRY_SCHEMA).coalesce(1), "first"
    )

    assert [
        command
        for request_file in tmp_path.iterdir()
        for command in json.loads(request_file.read_text())
    ] == [
        ["hset", "h", "pv", 1],
        ["expire", "h", 86_400],
        ["zadd", "z", {"12": 2}],
        ["expire", "z", 86_400],
        ["set", "s", 3],
        ["expire", "s", 86_400],
    ]
