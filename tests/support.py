"""Helpers for building test inputs and comparing results. All log lines and addresses are synthetic."""

import ipaddress
import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.sources.dataset import TABLES

SITE = "http://www.example.com/"

# 10 March 2024, 22:00:00 at UTC+8.
START_MS = 1_710_079_200_000


def ip_range(start_ip: str, end_ip: str, region: str | None) -> tuple:
    return (
        int(ipaddress.ip_address(start_ip)),
        int(ipaddress.ip_address(end_ip)),
        region,
    )


IP_RANGES = [
    ip_range("0.0.0.0", "0.0.0.0", "0|0|0|0|0"),
    ip_range("1.0.0.0", "1.0.0.9", "Land|0|North|Town|Fibre"),
    ip_range("1.0.0.10", "1.0.0.10", "Land|0|0|Town|0"),
    ip_range("1.0.0.20", "1.2.0.5", "Land|0||0|Cable"),
    ip_range("2.0.0.0", "2.0.0.9", "Land|0|Cut"),
    ip_range("2.0.0.10", "2.0.0.19", "Land|0|Cut||"),
    ip_range("2.0.0.20", "2.0.0.29", None),
    ip_range("2.0.0.30", "2.0.0.39", ""),
    ip_range("2.0.0.40", "2.0.0.49", "||||Radio"),
    ip_range("10.0.0.0", "10.255.255.255", "0|0|0|Intranet|Intranet"),
    ip_range("64.0.0.0", "255.255.255.255", "远国|0|南, 省|市|网"),
]


def arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return make_df(spark, [(line,) for line in lines], schemas.LINES)


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> dict:
    """Evaluate ``expression`` over column ``x`` and map each input value to its result."""
    return dict(
        collect_rows(
            make_df(spark, [(value,) for value in values], f"x {data_type}").select(
                "x", expression
            )
        )
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, rounding floats so that results from different engines compare equal."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.11g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffle_rows(df: DataFrame) -> int:
    """Run a query and return the total shuffle records written."""
    return _sum_plan_metric(df, "shuffleRecordsWritten")


def count_shuffle_bytes(df: DataFrame) -> int:
    """Run a query and return the total shuffle bytes written."""
    return _sum_plan_metric(df, "shuffleBytesWritten")


def _sum_plan_metric(df: DataFrame, metric_name: str) -> int:
    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        metric = node.metrics().get(metric_name)
        children = node.children()
        node_value = metric.get().value() if metric.isDefined() else 0
        return node_value + sum(
            sum_subtree(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def add_file(directory: Path, rows: Iterable[Sequence], schema: StructType) -> None:
    """Add a Parquet file atomically so that a stream watching the directory never reads a partial file."""
    directory.mkdir(parents=True, exist_ok=True)
    temp_path = directory / f"_{uuid.uuid4().hex}"
    pq.write_table(arrow_table(rows, schema), temp_path)
    temp_path.rename(directory / f"{temp_path.name[1:]}.parquet")


def corrupt_files(directory: Path) -> None:
    """Overwrite the Parquet files with invalid data so that a query fails if it opens one."""
    for path in directory.rglob("*.parquet"):
        path.write_text("not Parquet")


def text_lines(directory: Path) -> list[str]:
    """Return the sorted lines of all part files under ``directory``."""
    return sorted(
        line
        for part in directory.rglob("part-*")
        for line in part.read_text("utf-8").split("\n")[:-1]
    )


def run_sql(data_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` against a dataset in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def read_table_rows(data_dir: Path, table: str) -> list[SimpleNamespace]:
    """Read a dataset table as Python objects for computing expected results without Spark."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(data_dir / f"{table}.parquet").to_pylist()
    ]


def group_by_key(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def is_item_visit(row: SimpleNamespace) -> bool:
    """Return whether a row has both a visitor IP and a content item."""
    return bool(row.ip and row.cms_type and (row.cms_id or 0) > 0)


def server_line(
    ip: str = "1.0.0.1",
    time: str = "[10/Mar/2024:22:00:00 +0800]",
    traffic: str = "100",
    url: str = f"{SITE}video/12",
) -> str:
    return f'{ip} - - {time} "GET /api HTTP/1.1" 200 {traffic} "www.example.com" "{url}" - "agent/1.0" "-"'


def tab_line(
    time: str = "2024-03-10 22:00:00",
    url: str = f"{SITE}video/12",
    traffic: str = "100",
    ip: str = "1.0.0.1",
) -> str:
    return "\t".join([time, url, traffic, ip])


def json_message(**overrides: object) -> str:
    message = {
        "url": f"{SITE}video/12",
        "cmsType": "video",
        "cmsId": 12,
        "traffic": 100,
        "ip": "1.0.0.1",
    }
    return json.dumps(message | {"city": "Given", "time": START_MS} | overrides)


def detail_row(
    cms_type: str | None = "video",
    cms_id: int | None = 1,
    time: str = "2024-03-10 22:00:00",
    ip: str | None = "1.0.0.1",
    city: str | None = "North",
    traffic: int | None = 100,
    url: str | None = SITE,
) -> tuple:
    return url, cms_type, cms_id, traffic, ip, city, time, time[:10].replace("-", "")


def arrival_time(elapsed_seconds: float) -> datetime:
    return datetime.fromtimestamp(START_MS / 1000, timezone.utc) + timedelta(
        seconds=elapsed_seconds
    )


def messages(payloads: Iterable[str | None], first_offset: int = 0) -> list[tuple]:
    """Build message rows for a single partition, all arriving at ``START_MS``."""
    return [
        (0, offset, arrival_time(0), payload)
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_visit_event(
    elapsed_seconds: float,
    cms_id: int = 1,
    ip: str | None = "1.0.0.1",
    cms_type: str | None = "video",
    partition: int = 0,
    offset: int = 0,
) -> tuple:
    """Build a decoded visit event that occurs ``elapsed_seconds`` after ``START_MS``."""
    time_ms = START_MS + int(elapsed_seconds * 1000)
    return (
        partition,
        offset,
        arrival_time(elapsed_seconds),
        SITE,
        cms_type,
        cms_id,
        100,
        ip,
        "North",
        time_ms,
    )
