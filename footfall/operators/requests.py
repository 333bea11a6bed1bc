"""Full parsing of server log lines, including the path, status, client and response time the detail table omits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    lit,
    replace,
    split,
    substring_index,
    trim,
    when,
)

from footfall import schemas
from footfall.functions.times import format_day, parse_server_time, to_local_time
from footfall.operators.columns import with_columns_no_pushdown
from footfall.operators.screening import ACCEPTED, REJECTED
from footfall.settings import DEFAULT_SITE, Site

_WORD, _QUOTED = '[^ "]++', '"[^"]*+"'
_COMMON_LOG_PATTERN = (
    rf'^(?:{_WORD} ){{5}}"{_WORD} {_WORD} {_WORD}" [0-9]{{3}} (?:[0-9]{{1,18}}|-)'
)
_LOG_PATTERNS = {
    "tomcat": rf"{_COMMON_LOG_PATTERN}\z",
    "nginx": rf"{_COMMON_LOG_PATTERN} {_QUOTED} {_QUOTED} {_WORD} {_QUOTED} {_QUOTED}(?: {_WORD}){{4}}\z",
}


def parse_requests(file_lines: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Parse each line into fields and an ``outcome``, rejecting lines that do not fully match their log format.

    An application server line is ``ip ident user [time] "method target protocol" status bytes``. A web server line
    appends ``"host" "referer" body "agent" "forwarded" upstream upstream_status upstream_seconds seconds``.
    """
    line = col("line")
    is_match = coalesce(
        *(
            when(col("log_type") == name, line.rlike(regex))
            for name, regex in _LOG_PATTERNS.items()
        )
    )
    # Fields cannot contain quotes, so splitting a matching line on quotes gives parts at fixed positions.
    parts = with_columns_no_pushdown(
        file_lines, _parts=when(is_match, split(line, '"'))
    )
    indices = {"_client": 0, "_request": 1, "_response": 2, "_backend": 10}
    parts = with_columns_no_pushdown(
        parts,
        **{name: split(trim(get("_parts", i)), " ") for name, i in indices.items()},
    )

    parsed = with_columns_no_pushdown(
        parts, time_ms=parse_server_time(get("_client", 3), get("_client", 4))
    ).withColumns(
        {
            "log_day": format_day(to_local_time(col("time_ms"), site.time_zone)),
            "ip": get("_client", 0),
            "http_method": get("_request", 0),
            "request_path": substring_index(get("_request", 1), "?", 1),
            "status_code": get("_response", 0).cast("int"),
            "traffic": coalesce(get("_response", 1).try_cast("long"), lit(0)),
            "referer": get("_parts", 5),
            "agent": get("_parts", 7),
            "upstream": get("_backend", 0),
            "request_ms": _seconds_to_ms(get("_backend", 3)),
            "outcome": when(isnull("time_ms"), REJECTED).otherwise(ACCEPTED),
        }
    )
    return parsed.select("line", *schemas.REQUESTS.names, "outcome")


def _seconds_to_ms(seconds: Column) -> Column:
    return when(
        seconds.rlike(r"^[0-9]{1,9}\.[0-9]{3}\z"),
        replace(seconds, lit(".")).try_cast("long"),
    )
