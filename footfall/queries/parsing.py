"""Individual cleaning steps: content classification, region lookup, format detection and parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit, split

from footfall import schemas
from footfall.operators import cleaning, content, regions
from footfall.queries import inputs
from footfall.sources.dataset import read_table


def classify_content_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each formatted line's URL to a content item using the batch rules."""
    return content.classify_strict(_read_formatted_field(spark, data_dir, "url"))


def classify_content_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each formatted line's URL to a content item using the streaming rules."""
    return content.classify_lenient(_read_formatted_field(spark, data_dir, "url"))


def ip_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the province of each formatted line's IP address, falling back to the city or country."""
    return regions.with_city(
        _read_formatted_field(spark, data_dir, "ip"), inputs.ip_ranges(spark, data_dir)
    )


def ip_full_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the full region record of each formatted line's IP address."""
    return regions.with_full_region(
        _read_formatted_field(spark, data_dir, "ip"), inputs.ip_ranges(spark, data_dir)
    )


def detect_message_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the format of each message on the raw topic."""
    messages_df = cleaning.with_message_format(
        read_table(spark, data_dir, "raw_messages")
    )
    return messages_df.select("partition_no", "offset_no", "msg_format")


def clean_nginx_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the web server log lines into visits using the streaming rules."""
    return cleaning.clean_server_lines(
        inputs.read_web_server_lines(spark, data_dir), inputs.ip_ranges(spark, data_dir)
    )


def clean_tsv_lines(
    spark: SparkSession, data_dir: str, fallback_ms: int = 1_710_086_400_000
) -> DataFrame:
    """Parse formatted lines into visits using the streaming rules; unparseable times default to ``fallback_ms``."""
    lines_df = read_table(spark, data_dir, "formatted_lines")
    return cleaning.clean_tab_lines(
        lines_df, inputs.ip_ranges(spark, data_dir), lit(fallback_ms)
    )


def clean_csv_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw topic's CSV messages into visits."""
    return cleaning.clean_csv_messages(
        read_table(spark, data_dir, "raw_messages")
    ).drop("arrived_at")


def clean_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw topic's JSON messages and return the valid visits."""
    return cleaning.clean_json_messages(
        read_table(spark, data_dir, "raw_messages")
    ).drop("arrived_at")


def decode_visit_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the cleaned topic's messages into the valid visits that the streaming metrics count."""
    return cleaning.decode_visits(read_table(spark, data_dir, "visit_messages")).drop(
        "arrived_at"
    )


def _read_formatted_field(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw value of one field from each formatted line, skipping lines with too few fields."""
    field = get(split("line", "\t"), schemas.FORMATTED.names.index(name))
    return (
        read_table(spark, data_dir, "formatted_lines")
        .select(field.alias(name))
        .dropna()
    )
