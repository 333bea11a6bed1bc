"""Parse log lines and messages into typed visits for the streaming pipeline.

Every function accepts both batch and streaming DataFrames.

Server log lines and TSV lines have no content or region fields, so they are enriched by lookup. CSV and JSON
messages include both, and those values are trusted. Other input columns, such as message offsets, pass through.

In formats that tolerate an invalid timestamp, ``fallback_ms`` replaces it. It defaults to the message's arrival
time rather than the wall clock, so that replays are deterministic.

With ``keep_all``, no rows are dropped and ``is_kept`` flags those that pass validation, so an audit needs one scan.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    unix_millis,
    when,
)

from footfall import schemas
from footfall.functions.layouts import (
    CsvMessage,
    JsonMessage,
    ServerLine,
    TabLine,
    message_format,
)
from footfall.functions.text import (
    is_non_empty,
    long_or_zero,
    to_long,
    trim_spaces_and_controls,
)
from footfall.functions.times import parse_local_time, to_epoch_ms
from footfall.operators import quality
from footfall.operators.columns import with_columns_no_pushdown
from footfall.operators.content import classify_lenient
from footfall.operators.regions import with_city
from footfall.settings import DEFAULT_SITE, Site

_LABELS = ("cms_type", "cms_id", "city")


@dataclass(frozen=True)
class _FormatSpec:
    """Parsing and validation rules for one input format.

    Attributes:
        split: Splits the raw text into fields.
        visit: Builds the visit struct from those fields, or null if the record is malformed.
        keep: Predicate on the visit columns that a valid row must satisfy.
    """

    split: Callable[[Column], Column]
    visit: Callable[[Column], Column]
    keep: Column


def read_server_lines(
    lines: DataFrame, site: Site = DEFAULT_SITE, keep_all: bool = False
) -> DataFrame:
    """Parse server log lines into visits with a content item but no region.

    Lines without a referer, timestamp or external IP are dropped.
    """
    return classify_lenient(
        _parse_visits(lines, "line", {"nginx": _server_format()}, keep_all), site
    ).drop("city")


def clean_server_lines(
    lines: DataFrame, ip_ranges: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Parse lines with :func:`read_server_lines` and enrich them with the region."""
    return _move_visit_columns_last(
        with_city(read_server_lines(lines, site), ip_ranges)
    )


def clean_tab_lines(
    lines: DataFrame,
    ip_ranges: DataFrame,
    fallback_ms: Column,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Parse and enrich the first batch stage's TSV output, dropping lines without a referer or external IP."""
    visits = _parse_visits(lines, "line", {"tsv": _tab_format(site, fallback_ms)})
    return _move_visit_columns_last(
        with_city(classify_lenient(visits, site), ip_ranges)
    )


def with_message_format(messages: DataFrame) -> DataFrame:
    """Trim ``payload`` and add its detected ``msg_format``."""
    trimmed = messages.withColumn("payload", trim_spaces_and_controls(col("payload")))
    return with_columns_no_pushdown(trimmed, msg_format=message_format(col("payload")))


def clean_csv_messages(
    messages: DataFrame, fallback_ms: Column | None = None
) -> DataFrame:
    """Parse the raw topic's CSV messages into visits, dropping those without a URL, content type or external IP."""
    formats = {"csv": _raw_csv_format(_fallback_or_arrival_ms(fallback_ms))}
    return _parse_visits(with_message_format(messages), "payload", formats)


def clean_json_messages(messages: DataFrame) -> DataFrame:
    """Parse the raw topic's JSON messages into valid visits, dropping any with malformed JSON or invalid numbers."""
    return _parse_visits(
        with_message_format(messages), "payload", {"json": _json_format()}
    )


def read_mixed_messages(
    messages: DataFrame,
    site: Site = DEFAULT_SITE,
    fallback_ms: Column | None = None,
    keep_all: bool = False,
) -> DataFrame:
    """Parse messages of all four formats in one scan, applying the rules for each row's ``source_format``.

    The content item and region are null if the message does not include them.
    """
    fallback_ms = _fallback_or_arrival_ms(fallback_ms)
    formats = {
        "nginx": _server_format(),
        "tsv": _tab_format(site, fallback_ms),
        "csv": _raw_csv_format(fallback_ms),
        "json": _json_format(),
    }
    with_format = with_message_format(messages).withColumn(
        "source_format", col("msg_format")
    )
    return _parse_visits(with_format, "payload", formats, keep_all)


def clean_mixed_messages(
    messages: DataFrame,
    ip_ranges: DataFrame,
    site: Site = DEFAULT_SITE,
    fallback_ms: Column | None = None,
) -> DataFrame:
    """Parse messages with :func:`read_mixed_messages` and fill in missing content items and regions with one join."""
    visits = read_mixed_messages(messages, site, fallback_ms).withColumn(
        "_given", struct(*_LABELS)
    )
    is_trusted = col("source_format").isin("csv", "json")
    enriched = with_city(classify_lenient(visits, site), ip_ranges).withColumns(
        {
            name: when(is_trusted, col("_given")[name]).otherwise(col(name))
            for name in _LABELS
        }
    )
    return _move_visit_columns_last(enriched.drop("source_format", "_given"))


def decode_visits(
    messages: DataFrame, site: Site = DEFAULT_SITE, fallback_ms: Column | None = None
) -> DataFrame:
    """Parse valid visits from the cleaned topic, which also receives JSON and CSV from other producers.

    CSV timestamps may be local time strings or epoch milliseconds. Missing string fields are empty rather than null.
    """
    with_format = messages.withColumn(
        "payload", trim_spaces_and_controls(col("payload"))
    ).withColumn(
        "msg_format", when(col("payload").startswith("{"), "json").otherwise("csv")
    )
    formats = {
        "json": _json_format(),
        "csv": _cleaned_csv_format(site, _fallback_or_arrival_ms(fallback_ms)),
    }
    return _parse_visits(with_format, "payload", formats).fillna(
        "", ["cms_type", "city"]
    )


def read_export_lines(
    lines: DataFrame, fallback_ms: Column, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Parse a CSV export of the detail table without validation, dropping only lines truncated before the region."""

    def parse_visit(parts: Column) -> Column:
        message = CsvMessage(parts)
        time_ms = coalesce(
            _local_text_to_epoch_ms(message.text("time_ms"), site), fallback_ms
        )
        return when(message.reaches("city"), _message_visit(message, time_ms=time_ms))

    return _parse_visits(
        lines, "line", {"csv": _FormatSpec(CsvMessage.split, parse_visit, lit(True))}
    )


def encode_visits(visits: DataFrame, keyed: bool = False) -> DataFrame:
    """Serialize visits as JSON messages for a topic.

    With ``keyed``, messages are keyed by IP, so each visitor's messages share a partition and stay in order.
    """
    key_columns = [col("ip").alias("msg_key")] if keyed else []
    return visits.select(*key_columns, JsonMessage.render().alias("payload"))


def read_encoded_visits(messages: DataFrame) -> DataFrame:
    """Deserialize the output of :func:`encode_visits` without validation. Omitted string fields are null."""
    return _parse_visits(
        messages,
        "payload",
        {"json": _FormatSpec(JsonMessage.split, _json_visit, lit(True))},
    )


def _server_format() -> _FormatSpec:
    def parse_visit(parts: Column) -> Column:
        line = ServerLine(parts)
        visit = _visit_struct(
            url=line.url,
            traffic=long_or_zero(line.traffic_text),
            ip=line.ip,
            time_ms=line.time_ms,
        )
        return when(line.is_complete, visit)

    return _FormatSpec(ServerLine.split, parse_visit, quality.is_valid_visit())


def _tab_format(site: Site, fallback_ms: Column) -> _FormatSpec:
    def parse_visit(parts: Column) -> Column:
        line = TabLine(parts)
        time_ms = coalesce(_local_text_to_epoch_ms(line.time_text, site), fallback_ms)
        visit = _visit_struct(
            url=line.url,
            traffic=long_or_zero(line.traffic_text),
            ip=line.ip,
            time_ms=time_ms,
        )
        return when(line.is_complete, visit)

    return _FormatSpec(
        TabLine.split, parse_visit, quality.has_referer() & quality.is_external()
    )


def _raw_csv_format(fallback_ms: Column) -> _FormatSpec:
    def parse_visit(parts: Column) -> Column:
        message = CsvMessage(parts)
        time_ms = coalesce(to_long(message.text("time_ms")), fallback_ms)
        return when(
            message.reaches("time_ms"), _message_visit(message, time_ms=time_ms)
        )

    is_valid = (
        is_non_empty(col("url")) & is_non_empty(col("cms_type")) & quality.is_external()
    )
    return _FormatSpec(CsvMessage.split, parse_visit, is_valid)


def _cleaned_csv_format(site: Site, fallback_ms: Column) -> _FormatSpec:
    def parse_visit(parts: Column) -> Column:
        message = CsvMessage(parts)
        raw_time = message.text("time_ms")
        time_ms = when(
            raw_time.contains("-"), _local_text_to_epoch_ms(raw_time, site)
        ).otherwise(to_long(raw_time))
        return when(
            message.reaches("time_ms"),
            _message_visit(message, time_ms=coalesce(time_ms, fallback_ms)),
        )

    return _FormatSpec(CsvMessage.split, parse_visit, quality.is_valid_visit())


def _json_format() -> _FormatSpec:
    is_valid = quality.is_valid_visit() & isnotnull("cms_id") & isnotnull("traffic")
    return _FormatSpec(JsonMessage.split, _json_visit, is_valid)


def _json_visit(parts: Column) -> Column:
    message = JsonMessage(parts)
    return when(message.is_object, _message_visit(message))


def _parse_visits(
    rows: DataFrame,
    text_column: str,
    formats: dict[str, _FormatSpec],
    keep_all: bool = False,
) -> DataFrame:
    """Replace ``text_column`` with the parsed visit columns, dropping malformed and invalid rows unless ``keep_all``.

    If a ``msg_format`` column is present, it selects each row's format, and rows matching none are invalid.
    Otherwise ``formats`` must have exactly one entry, which is applied to every row.
    """
    row_format = col("msg_format") if "msg_format" in rows.columns else lit(*formats)
    passthrough_columns = [
        name for name in rows.columns if name not in (text_column, "msg_format")
    ]
    # Parse each format in its own step; a single step would generate a method too large for the JVM to compile.
    for name, spec in formats.items():
        rows = rows.withColumn(
            "_parts", when(row_format.isin(name), spec.split(col(text_column)))
        )
        rows = with_columns_no_pushdown(rows, **{f"_{name}": spec.visit(col("_parts"))})
    visit = coalesce(*(f"_{name}" for name in formats))
    is_valid = coalesce(
        *(when(row_format.isin(name), spec.keep) for name, spec in formats.items())
    )
    if keep_all:
        is_kept = coalesce(visit.isNotNull() & is_valid, lit(False)).alias("is_kept")
        return rows.select("*", inline(array(visit))).select(
            *passthrough_columns, is_kept, *schemas.VISITS.names
        )
    visits = rows.filter(visit.isNotNull()).select("*", inline(array(visit)))
    return visits.filter(is_valid).select(*passthrough_columns, *schemas.VISITS.names)


def _visit_struct(**values: Column) -> Column:
    """Build a struct matching the visit schema, with null for any field not provided."""
    return struct(
        *(
            values.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in schemas.VISITS
        )
    )


def _message_visit(message: CsvMessage | JsonMessage, **overrides: Column) -> Column:
    return _visit_struct(
        **{
            name: message.value(name)
            for name in schemas.VISITS.names
            if name not in overrides
        },
        **overrides,
    )


def _local_text_to_epoch_ms(text: Column, site: Site) -> Column:
    return to_epoch_ms(parse_local_time(text), site.time_zone)


def _fallback_or_arrival_ms(fallback_ms: Column | None) -> Column:
    return unix_millis("arrived_at") if fallback_ms is None else fallback_ms


def _move_visit_columns_last(visits: DataFrame) -> DataFrame:
    other_columns = [
        name for name in visits.columns if name not in schemas.VISITS.names
    ]
    return visits.select(*other_columns, *schemas.VISITS.names)
