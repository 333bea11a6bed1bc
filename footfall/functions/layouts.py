"""Parsers for the four request formats: server log line, TSV, CSV and JSON.

Each class is a typed view of one split line. ``split`` is the expensive step, so callers store its result in a
column and build the view over that column.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    replace,
    size,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from footfall.functions.text import (
    split_leading_fields,
    long_or_zero,
    to_long,
    trim_spaces_and_controls,
)
from footfall.functions.times import parse_server_time

# Maps each visit column to its JSON key. CSV messages contain the same fields in this order.
MESSAGE_KEYS = {
    "url": "url",
    "cms_type": "cmsType",
    "cms_id": "cmsId",
    "traffic": "traffic",
    "ip": "ip",
    "city": "city",
    "time_ms": "time",
}
_NUMBER_COLUMNS = ("cms_id", "traffic", "time_ms")


@dataclass(frozen=True)
class ServerLine:
    """``ip - - [time zone] "GET /path HTTP/1.1" status bytes "host" "referer" ...``, split on every space."""

    tokens: Column

    @staticmethod
    def split(line: Column) -> Column:
        return split_leading_fields(line, " ", 12)

    @property
    def is_complete(self) -> Column:
        return get(self.tokens, 11).isNotNull()

    @property
    def ip(self) -> Column:
        return get(self.tokens, 0)

    @property
    def time_ms(self) -> Column:
        return parse_server_time(get(self.tokens, 3), get(self.tokens, 4))

    @property
    def traffic_text(self) -> Column:
        return get(self.tokens, 9)

    @property
    def url(self) -> Column:
        """The referer, used as the visited page because most requests are issued by that page."""
        return replace(get(self.tokens, 11), lit('"'))


@dataclass(frozen=True)
class TabLine:
    """An unquoted TSV line with local time, URL, bytes and IP address fields."""

    fields: Column

    @staticmethod
    def split(line: Column) -> Column:
        return split_leading_fields(line, "\t", 4)

    @staticmethod
    def render() -> Column:
        """Serialize a row of the formatted table as a TSV line."""
        return concat_ws("\t", "log_time", "url", "traffic", "ip")

    @property
    def is_complete(self) -> Column:
        return self.ip.isNotNull()

    @property
    def time_text(self) -> Column:
        return get(self.fields, 0)

    @property
    def url(self) -> Column:
        return get(self.fields, 1)

    @property
    def traffic_text(self) -> Column:
        return get(self.fields, 2)

    @property
    def ip(self) -> Column:
        return get(self.fields, 3)


@dataclass(frozen=True)
class CsvMessage:
    """A visit encoded as CSV. Producers do not quote values, so a comma in a URL shifts the remaining fields."""

    fields: Column

    @staticmethod
    def split(text: Column) -> Column:
        return F.split(text, ",", len(MESSAGE_KEYS) + 1)

    def reaches(self, column: str) -> Column:
        """Check whether the message has enough fields to include ``column``."""
        return self._field(column).isNotNull()

    def text(self, column: str) -> Column:
        return trim_spaces_and_controls(self._field(column))

    def value(self, column: str) -> Column:
        """Return the typed value of ``column``; invalid numbers become 0."""
        return (
            long_or_zero(self.text(column))
            if column in _NUMBER_COLUMNS
            else self.text(column)
        )

    def _field(self, column: str) -> Column:
        return get(self.fields, list(MESSAGE_KEYS).index(column))


@dataclass(frozen=True)
class JsonMessage:
    """One strictly well-formed JSON object with the keys of :data:`MESSAGE_KEYS`."""

    parsed: Column

    @staticmethod
    def split(text: Column) -> Column:
        """Parse every value as a string, so quoted and unquoted numbers are treated the same.

        Spark ignores content after the first JSON value. To detect it, the input is wrapped in an array between two
        sentinel objects; anything other than exactly one value displaces them. The sentinels contain the input's
        hash, so the input cannot spoof them. Spark also returns partial results for malformed JSON, and only
        reports this in the corrupt record column of an enclosing object.
        """
        fields_ddl = ", ".join(f"`{key}` string" for key in MESSAGE_KEYS.values())
        sentinel = xxhash64(text).cast("string")
        prefix = lit('{"objects":[{"url":"')
        suffix = lit('"}]}')
        wrapped = concat(
            prefix, sentinel, lit('"},'), text, lit(',{"url":"'), sentinel, suffix
        )
        strict_options = {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "bad",
        }
        parsed = from_json(
            wrapped, f"objects array<struct<{fields_ddl}>>, bad string", strict_options
        )
        return struct(parsed.alias("json"), sentinel.alias("guard"))

    @staticmethod
    def render() -> Column:
        """Serialize a visit row as JSON, omitting null fields."""
        fields = [col(column).alias(key) for column, key in MESSAGE_KEYS.items()]
        return to_json(struct(*fields), {"ignoreNullFields": "true"})

    @property
    def is_object(self) -> Column:
        objects = self.parsed["json"]["objects"]
        sentinel = self.parsed["guard"]
        is_single_value = (
            (size(objects) == 3)
            & (get(objects, 0)["url"] == sentinel)
            & (get(objects, 2)["url"] == sentinel)
        )
        return (
            self.parsed["json"]["bad"].isNull()
            & get(objects, 1).isNotNull()
            & is_single_value
        )

    def value(self, column: str) -> Column:
        """Return the typed value of ``column``: 0 for a missing number, null for a missing string or invalid number."""
        text = get(self.parsed["json"]["objects"], 1)[MESSAGE_KEYS[column]]
        return (
            when(text.isNull(), 0).otherwise(to_long(text))
            if column in _NUMBER_COLUMNS
            else text
        )


def message_format(text: Column) -> Column:
    """Classify a trimmed message as ``empty``, ``json``, ``nginx``, ``tsv`` or ``csv`` without parsing it."""
    return (
        when(text.isNull() | (text == ""), "empty")
        .when(text.startswith("{"), "json")
        .when(text.contains(" - - [") & text.contains("HTTP/"), "nginx")
        .when(substring_index(text, "\t", 3) != text, "tsv")
        .otherwise("csv")
    )
