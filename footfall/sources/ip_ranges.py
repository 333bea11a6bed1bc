"""Reader for the lookup table that maps IPv4 ranges to regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, split

from footfall import schemas
from footfall.functions.addresses import ipv4_to_long
from footfall.operators.regions import find_overlapping_ranges
from footfall.sources.text import read_lines


def read_ip_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Read IP ranges from Parquet or a ``.txt`` file (see :func:`parse_range_lines`), raising if any overlap."""
    if path.endswith(".txt"):
        ranges = parse_range_lines(read_lines(spark, path))
    else:
        ranges = spark.read.schema(schemas.IP_RANGES).parquet(path)
    if (overlap := find_overlapping_ranges(ranges).first()) is not None:
        raise ValueError(f"ranges in {path} overlap, for instance {overlap}")
    return ranges


def parse_range_lines(lines: DataFrame) -> DataFrame:
    """Parse IP ranges from lines of the form ``start_ip|end_ip|country|area|province|city|provider``.

    Lines without two valid IPv4 addresses where ``start_ip <= end_ip``, such as comments, are skipped.
    """
    fields = split("line", r"\|", 3)
    ranges = lines.select(
        ipv4_to_long(get(fields, 0)).alias("start_ip"),
        ipv4_to_long(get(fields, 1)).alias("end_ip"),
        get(fields, 2).alias("region"),
    )
    return ranges.filter(col("start_ip") <= col("end_ip"))
