"""Compare each catalog query with its reference SQL on realistic, edge-case and empty datasets."""

import importlib
import traceback
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from footfall.queries.catalog import QUERIES
from footfall.sources.dataset import TABLES, read_table
from tests.odd_dataset import write_dataset
from tests.support import to_multiset, physical_plan, collect_rows, run_sql

# These queries return approximate or model-based results; other test modules check their accuracy.
QUERIES_WITHOUT_SQL = {
    "approx_daily_content_uv",
    "approx_heavy_urls",
    "approx_response_size_quantiles",
    "approx_weekly_region_uv",
    "content_importance",
    "content_recommendations",
    "hourly_traffic_forecast",
    "live_anomaly_scores",
    "robot_classifier",
    "stream_approx_online_users",
    "top_videos_without_robots",
    "visitor_segments",
}
# These are compared with plain Python implementations in test_operations_jobs.py.
QUERIES_WITHOUT_SQL |= {
    "close_day_job",
    "feed_health_job",
    "keyed_tables_load_job",
    "request_log_job",
    "service_health_report",
    "visitor_profile_job",
}
SLOW_OPERATORS = ("EvalPython", "InPandas", "NestedLoopJoin", "CartesianProduct")


@dataclass(frozen=True)
class QueryResult:
    data_dir: Path
    columns: list[str]
    rows: list[tuple]
    plan: str


@pytest.fixture(scope="module", autouse=True)
def inner_plans() -> Iterator[dict]:
    """Yield plan getters for the writes and streaming queries that jobs run internally, keyed by library call stack."""
    plan_getters = {}
    original_init = DataFrameWriter.__init__
    original_start = DataStreamWriter.start

    def get_call_stack() -> tuple[str, ...]:
        return tuple(
            f"{frame.name}:{frame.lineno}"
            for frame in traceback.extract_stack()
            if "footfall" in frame.filename
        )

    def init_and_record_plan(writer, df):
        if get_call_stack() not in plan_getters:
            plan_getters[get_call_stack()] = lambda plan=physical_plan(df): plan
        original_init(writer, df)

    def start_and_record_plan(writer):
        query = original_start(writer)
        plan_getters.setdefault(
            get_call_stack(), lambda: query._jsq.explainInternal(False)
        )
        return query

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_and_record_plan)
        patch.setattr(DataStreamWriter, "start", start_and_record_plan)
        yield plan_getters


@pytest.fixture(scope="module")
def results(
    spark: SparkSession,
    datasets: Path,
    tmp_path_factory: pytest.TempPathFactory,
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single query leaves most cores idle on inputs this small."""
    data_dirs = {
        "realistic": datasets / "sf0.01",
        "odd": request.getfixturevalue("odd_dataset"),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }

    def run_query(name: str, dataset: str) -> QueryResult:
        result_df = QUERIES[name](spark, str(data_dirs[dataset]))
        return QueryResult(
            data_dirs[dataset],
            result_df.columns,
            collect_rows(result_df),
            physical_plan(result_df),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["realistic", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_without_slow_operators(results, name, dataset):
    result = results[name, dataset].result()

    assert [operator for operator in SLOW_OPERATORS if operator in result.plan] == []
    assert result.rows or dataset != "realistic"
    if name not in QUERIES_WITHOUT_SQL:
        sql = getattr(
            importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
        )
        expected_columns, expected_rows = run_sql(result.data_dir, sql)
        actual = to_multiset(result.rows)
        expected = to_multiset(expected_rows)
        assert result.columns == expected_columns
        assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])


def test_intermediate_job_plans_have_no_slow_operators(spark, odd_dataset, inner_plans):
    QUERIES["stream_clean_job"](spark, str(odd_dataset))
    plans = {call_stack: get_plan() for call_stack, get_plan in inner_plans.items()}
    assert any("from_json" in plan for plan in plans.values())
    assert [
        call_stack
        for call_stack, plan in plans.items()
        if any(operator in plan for operator in SLOW_OPERATORS)
    ] == []


def test_results_are_independent_of_file_layout_and_row_order(
    spark, odd_dataset, tmp_path
):
    for table in TABLES:
        read_table(spark, str(odd_dataset), table).repartition(3).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    for name in ("read_topic_from_latest", "late_visits", "stream_online_spells"):
        assert to_multiset(QUERIES[name](spark, str(tmp_path))) == to_multiset(
            QUERIES[name](spark, str(odd_dataset))
        )
