"""Schemas of the tables shared between jobs.

Readers always use an explicit schema instead of inference, so ``log_day`` stays a string and empty tables can be read.
Columns ending in ``_ms`` and window bounds are epoch milliseconds.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_INT = IntegerType()


def _table(*bases: StructType, **columns: DataType) -> StructType:
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# ``url`` is the request's referer, ``traffic`` is the response size in bytes, and ``city`` is usually a province.
_REQUEST = _table(
    url=_TEXT, cms_type=_TEXT, cms_id=_LONG, traffic=_LONG, ip=_TEXT, city=_TEXT
)
_POSITION = _table(partition_no=_LONG, offset_no=_LONG, arrived_at=TimestampType())

LINES = _table(line=_TEXT)
LOG_FILE_LINES = _table(log_file=_TEXT, line_no=_LONG, log_type=_TEXT, line=_TEXT)
DAY_LINES = _table(log_day=_TEXT, line=_TEXT)

FORMATTED = _table(log_time=_TEXT, url=_TEXT, traffic=_TEXT, ip=_TEXT)
DETAIL = _table(_REQUEST, log_time=_TEXT, log_day=_TEXT)
REFRESHED_DETAIL = _table(DETAIL, changed=BooleanType())

MESSAGES = _table(_POSITION, payload=_TEXT)
TOPIC_MESSAGES = _table(MESSAGES, msg_key=_TEXT, log_type=_TEXT)
OFFSETS = _table(partition_no=_LONG, offset_no=_LONG)
VISITS = _table(_REQUEST, time_ms=_LONG)
VISIT_EVENTS = _table(_POSITION, VISITS)
VALIDATED_VISITS = _table(VISIT_EVENTS, verdict=_TEXT, gate=_TEXT)
WATERMARKED_VISITS = _table(VISIT_EVENTS, watermark_ms=_LONG)

IP_RANGES = _table(start_ip=_LONG, end_ip=_LONG, region=_TEXT)
REPORTS = _table(
    report=_TEXT,
    log_day=_TEXT,
    cms_id=_LONG,
    city=_TEXT,
    ip=_TEXT,
    amount=_LONG,
    times_rank=_INT,
)
VALIDATED_REPORTS = _table(REPORTS, outcome=_TEXT)
SERVING_ENTRIES = _table(
    store_key=_TEXT, field_name=_TEXT, kind=_TEXT, amount=_LONG, expires_ms=_LONG
)
VISITOR_LABELS = _table(ip=_TEXT, is_robot=BooleanType())

_PERIOD_ITEM = _table(grain=_TEXT, period_label=_TEXT, cms_type=_TEXT, cms_id=_LONG)
CONTENT_ROLLUP = _table(_PERIOD_ITEM, pv=_LONG, uv=_LONG, traffics=_LONG, log_day=_TEXT)
REGION_SUMMARIES = _table(city=_TEXT, pv=_LONG, visitors=BinaryType(), log_day=_TEXT)

_SPAN = _table(first=_LONG, last=_LONG, city=_TEXT)
VISITOR_DAYS = _table(
    _table(ip=_TEXT, cms_type=_TEXT, cms_id=_LONG),
    _SPAN,
    hits=_LONG,
    traffics=_LONG,
    log_day=_TEXT,
)

_REQUEST_METADATA = _table(
    log_file=_TEXT,
    line_no=_LONG,
    log_type=_TEXT,
    log_day=_TEXT,
    time_ms=_LONG,
    ip=_TEXT,
)
_HTTP_FIELDS = _table(
    http_method=_TEXT, request_path=_TEXT, status_code=_INT, traffic=_LONG
)
REQUESTS = _table(
    _REQUEST_METADATA,
    _HTTP_FIELDS,
    referer=_TEXT,
    agent=_TEXT,
    upstream=_TEXT,
    request_ms=_LONG,
)

_FEED_MINUTE = _table(
    partition_no=_LONG, minute_start=_LONG, messages=_LONG, undated=_LONG, ahead=_LONG
)
FEED_HEALTH = _table(
    _FEED_MINUTE, timed=_LONG, delayed=_LONG, max_lag_ms=_LONG, idle_minutes=_LONG
)
