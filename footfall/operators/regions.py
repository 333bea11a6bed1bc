"""IP-to-region lookup: a range join that runs as a hash join, for both batch and streaming DataFrames.

A plain ``BETWEEN`` join compares every request with every range. Here each range is bucketed by the networks
it overlaps, and a request is compared only with the ranges in its own bucket. The bucket is its /16, or its /24
if the /16 is dense, so no request is compared with more than about 256 ranges. However wide the ranges are,
bucketing adds at most one row per /16 and one per range. Ranges must not overlap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from footfall.functions.addresses import (
    ipv4_to_long,
    or_unknown,
    region_field,
    region_label,
)
from footfall.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    ROW_OVERHEAD_BYTES,
    skew_safe_join,
)

_NUM_NETWORKS = 1 << 16
_DENSE_NETWORK_THRESHOLD = 256


def with_city(requests: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Set ``city`` to the province of ``ip``, falling back to its city, its country, then the unknown label."""
    enriched = join_ip_ranges(
        requests, ip_ranges, {"city": region_label(col("region"))}
    )
    return enriched.withColumn("city", or_unknown(col("city")))


def with_full_region(requests: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Set ``region`` to the full region record of ``ip``, or to an empty string if there is none."""
    return join_ip_ranges(requests, ip_ranges, {"region": col("region")}).fillna(
        {"region": ""}
    )


def with_region_fields(
    requests: DataFrame, ip_ranges: DataFrame, *names: str
) -> DataFrame:
    """Add the named region fields, such as ``provider``, filling missing values with the unknown label."""
    enriched = join_ip_ranges(
        requests, ip_ranges, {name: region_field(col("region"), name) for name in names}
    )
    return enriched.withColumns({name: or_unknown(col(name)) for name in names})


def join_ip_ranges(
    requests: DataFrame,
    ip_ranges: DataFrame,
    columns: dict[str, Column],
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Add ``columns`` from the range containing each ``ip``, or nulls if unmatched. No row is added or dropped.

    ``columns`` are expressions over ``ip_ranges``, so they are evaluated per range rather than per request. The
    size of the ranges is estimated first, and they are broadcast only if it is within the limit.
    """
    index_bytes, dense_networks = _compute_range_stats(ip_ranges)
    index = ip_ranges.select(
        col("start_ip").alias("_first"),
        col("end_ip").alias("_last"),
        *(expr.alias(name) for name, expr in columns.items()),
    ).withColumn("_network", _explode_networks("_first", "_last"))
    ip_long = col("_number")
    join_key = _network(ip_long)
    if dense_networks:
        index = _split_dense_networks(index, dense_networks)
        join_key = when(join_key.isin(dense_networks), _subnet_id(ip_long)).otherwise(
            join_key
        )

    keyed = requests.drop(*columns).withColumn("_number", ipv4_to_long(col("ip")))
    in_range = ip_long.between(col("_first"), col("_last"))
    keyed = keyed.withColumn("_network", join_key)
    joined = skew_safe_join(
        keyed,
        index,
        ["_network"],
        "left",
        index_bytes,
        broadcast_limit_bytes,
        where=in_range,
    )
    return joined.select(
        *requests.columns, *(name for name in columns if name not in requests.columns)
    )


def find_overlapping_ranges(ip_ranges: DataFrame) -> DataFrame:
    """Return the ranges that start inside another range. A request in an overlap would be counted twice."""
    preceding = (
        Window.partitionBy("_network")
        .orderBy("start_ip")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucketed = ip_ranges.withColumn("_network", _explode_networks("start_ip", "end_ip"))
    flagged = bucketed.withColumn(
        "_overlaps", col("start_ip") <= F.max("end_ip").over(preceding)
    )
    return flagged.filter("_overlaps").select(ip_ranges.columns).distinct()


def _explode_networks(start_col: str, end_col: str) -> Column:
    return explode(sequence(_network(col(start_col)), _network(col(end_col))))


def _network(address: Column) -> Column:
    """Return the id of an address's /16 network."""
    return shiftright(address, 16)


def _subnet_id(address: Column) -> Column:
    """Return the id of an address's /24 subnet, offset past the /16 ids to avoid collisions."""
    return shiftright(address, 8) + _NUM_NETWORKS


def _split_dense_networks(index: DataFrame, dense_networks: list[int]) -> DataFrame:
    """Rebucket the ranges in ``dense_networks`` by the /24 subnets they overlap within each network."""
    start_ip = greatest("_first", shiftleft("_network", 16))
    end_ip = least("_last", shiftleft(col("_network") + 1, 16) - 1)
    subnets = when(
        col("_network").isin(dense_networks),
        sequence(_subnet_id(start_ip), _subnet_id(end_ip)),
    )
    return index.withColumn("_network", explode(subnets.otherwise(array("_network"))))


def _compute_range_stats(ip_ranges: DataFrame) -> tuple[int, list[int]]:
    """Return an upper bound on the bucketed ranges' size in bytes, and the dense /16 networks (at most 65,536)."""
    max_copies = _network(col("end_ip")) - _network(col("start_ip")) + 2
    row_bytes = coalesce(octet_length("region"), lit(0)) + ROW_OVERHEAD_BYTES
    sizes = (
        ip_ranges.select(
            _network(col("start_ip")).alias("network"),
            (max_copies * row_bytes).alias("bytes"),
        )
        .rollup("network")
        .agg(F.sum("bytes").alias("bytes"), count("*").alias("ranges"))
        .filter(isnull("network") | (col("ranges") > _DENSE_NETWORK_THRESHOLD))
    )
    bytes_by_network = dict(sizes.select("network", "bytes").collect())
    return bytes_by_network.pop(None, 0), sorted(bytes_by_network)
