"""Service health metrics: error counts and latency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)

from footfall.metrics.windows import period_start

PERCENTILES = (50, 95, 99)

_GROUP_KEYS = ("hour_start", "grain", "subject")


def service_health(requests: DataFrame) -> DataFrame:
    """Compute hourly request counts, error counts and exact latency percentiles per ``endpoint`` and ``upstream``.

    Percentiles come from a latency histogram with 1 ms buckets, pre-aggregated before the shuffle. The task for a
    hot endpoint therefore receives one row per distinct latency rather than one per request.
    """

    def dimension(grain: str, name: Column) -> Column:
        return struct(lit(grain).alias("grain"), name.alias("subject"))

    def percentile(percent: int) -> Column:
        reaches_rank = 100 * col("as_fast") >= percent * col("all_timed")
        return F.min(when(reaches_rank, col("request_ms"))).alias(f"p{percent}_ms")

    endpoint = dimension("endpoint", concat_ws(" ", "http_method", "request_path"))
    dimensions = inline(
        array(endpoint, dimension("upstream", nullif("upstream", lit("-"))))
    )
    samples = when(isnotnull("request_ms"), col("requests")).otherwise(0)
    window = Window.partitionBy(*_GROUP_KEYS)
    return (
        requests.select(
            period_start(60).alias("hour_start"),
            "status_code",
            "request_ms",
            dimensions,
        )
        .filter(isnotnull("subject"))
        .groupBy(*_GROUP_KEYS, "request_ms")
        .agg(
            count("*").alias("requests"),
            count_if(col("status_code").between(400, 499)).alias("client_errors"),
            count_if(col("status_code").between(500, 599)).alias("server_errors"),
        )
        .withColumn("timed", samples)
        .withColumn("as_fast", F.sum("timed").over(window.orderBy("request_ms")))
        .withColumn("all_timed", F.sum("timed").over(window))
        .groupBy(*_GROUP_KEYS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("requests", "client_errors", "server_errors", "timed")
            ),
            *map(percentile, PERCENTILES),
            F.max("request_ms").alias("max_ms"),
        )
    )
