"""Unit tests for column expressions. All malformed values are synthetic."""

import itertools
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, get, split

from footfall.functions import addresses, text, times, urls
from footfall.functions.layouts import message_format
from tests.support import evaluate, json_message, server_line, tab_line


def test_to_long_accepts_only_optional_sign_and_ascii_digits_within_64_bits(spark):
    valid = {
        "12": 12,
        "+007": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        "0" * 30 + "1": 1,
    }
    invalid = dict.fromkeys(
        [
            "",
            "-",
            " 12",
            "12 ",
            "12\n",
            "1.0",
            "1e3",
            "0x1",
            "12L",
            "١٢",
            str(2**63),
            None,
        ]
    )
    assert evaluate(spark, text.to_long(col("x")), valid | invalid) == valid | invalid


def test_trim_removes_control_characters_but_keeps_non_ascii_spaces(spark):
    cases = {
        " a b ": "a b",
        "\x00\ta": "a",
        "省\r\n": "省",
        " a　": " a　",
        " ": "",
        "": "",
        "!": "!",
    }
    assert evaluate(spark, text.trim_spaces_and_controls(col("x")), cases) == cases


def test_split_drops_only_trailing_empty_fields(spark):
    cases = {
        "a||b||": ["a", "", "b"],
        "|a": ["", "a"],
        "||": [""],
        "a|b|c|d|e": ["a", "b", "c", "d|e"],
    }
    assert evaluate(spark, text.split_leading_fields(col("x"), "|", 3), cases) == cases


def test_ipv4_octets_parse_as_decimal_even_with_leading_zeros(spark):
    octets = [
        "".join(digits)
        for width in (1, 2, 3)
        for digits in itertools.product("0123456789", repeat=width)
    ]
    expected = {
        f"{o}.0.1.{o}": int(o) * (2**24 + 1) + 256 if int(o) < 256 else None
        for o in octets
    }
    expected |= dict.fromkeys(
        ["1.2.3", "1.2.3.4.5", "1..2.3", "1.2.3.4\n", "1.2.3.0004", "::1", "", None]
    )
    assert evaluate(spark, addresses.ipv4_to_long(col("x")), expected) == expected


def test_detects_internal_ips_by_string_match(spark):
    internal = [
        "10.1.2.3",
        "10.x",
        "192.168.0.1",
        "172.16.0.1",
        "172.31.9.9",
        "127.0.0.1",
        "0.0.0.0",
        "",
        None,
    ]
    external = [
        "172.15.0.1",
        "172.32.0.1",
        "172.160.0.1",
        "127.0.0.2",
        "010.1.1.1",
        "100.1.1.1",
        "::1",
    ]
    expected = dict.fromkeys(internal, True) | dict.fromkeys(external, False)
    assert evaluate(spark, addresses.is_internal(col("x")), expected) == expected


def test_mask_ip_is_idempotent(spark):
    cases = {
        "1.2.3.4": "1.2.3.0",
        "001.2.3.004": "001.2.3.0",
        "::1": "",
        "1.2.3.400": "",
        "": "",
        None: None,
    }
    masked_ip = addresses.mask_ip(col("x"))
    assert (
        evaluate(spark, masked_ip, cases)
        == evaluate(spark, addresses.mask_ip(masked_ip), cases)
        == cases
    )


def test_region_label_falls_back_from_province_to_city_to_country(spark):
    cases = {
        "C|0|P|T|I": "P",
        "C|0|0|T|I": "T",
        "C|||T": "T",
        "C|0|0|0|I": "C",
        "0|0|0|0|0": "0",
        "||||I": "",
    }
    cases |= dict.fromkeys(["C|0|P", "C|0|P||", "", None])
    assert evaluate(spark, addresses.region_label(col("x")), cases) == cases


def test_parse_server_time_applies_utc_offset(spark):
    valid = [
        f"[29/{month}/2024:23:59:59 +0800]"
        for month in ("Jan", "Feb", "Sep", "Oct", "Dec")
    ]
    valid += [
        f"[10/Mar/2024:02:30:00 {offset}]"
        for offset in ("+0000", "-0000", "-0030", "-0330", "+0545", "+1800")
    ]
    invalid = [
        "[29/Feb/2023:00:00:00 +0800]",
        "[10/MAR/2024:00:00:00 +0800]",
        "[10/Mar/2024:24:00:00 +0800]",
    ]
    invalid += [
        "[1/Mar/2024:00:00:00 +0800]",
        "[10/Mar/2024:00:00:00 +1801]",
        "[10/Mar/2024:00:00:00 +0800]x",
        "x",
    ]
    expected = {
        time: int(datetime.strptime(time, "[%d/%b/%Y:%H:%M:%S %z]").timestamp()) * 1000
        for time in valid
    }
    tokens = split("x", " ")
    parsed = evaluate(
        spark, times.parse_server_time(get(tokens, 0), get(tokens, 1)), valid + invalid
    )
    assert parsed == expected | dict.fromkeys(invalid)


@pytest.mark.parametrize("zone", ["+08:00", "-03:30", "Europe/Paris"])
def test_local_times_round_trip_even_in_session_dst_gap(spark, zone):
    tz = (
        ZoneInfo(zone)
        if "/" in zone
        else timezone(datetime.strptime(zone, "%z").utcoffset())
    )
    local_times = [
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
        "2024-07-01 00:00:00",
        "1969-12-31 23:59:59",
    ]
    expected_ms = {
        time: int(datetime.fromisoformat(time).replace(tzinfo=tz).timestamp()) * 1000
        for time in local_times
    }
    assert (
        evaluate(
            spark,
            times.to_epoch_ms(times.parse_local_time(col("x")), zone),
            local_times,
        )
        == expected_ms
    )

    truncation_cases = {
        epoch_ms + 999: time for time, epoch_ms in expected_ms.items()
    } | {2**63 - 1: None}
    assert (
        evaluate(
            spark, times.format_local_time(col("x"), zone), truncation_cases, "long"
        )
        == truncation_cases
    )


def test_parse_day_returns_null_for_invalid_dates(spark):
    cases = {
        "20240229": "20240229",
        "20230229": None,
        "2024029": None,
        "202402290": None,
        "2024-2-9": None,
        "": None,
    }
    assert evaluate(spark, times.format_day(times.parse_day(col("x"))), cases) == cases


def test_extract_url_host_stops_at_delimiter_and_lowercases_only_ascii(spark):
    cases = {"HTTPS://A.b:80/c": "a.b", "http://É.Org?x": "É.org"}
    cases |= dict.fromkeys(["http://", " http://a", "ftp://a", None], "")
    assert evaluate(spark, urls.extract_url_host(col("x")), cases) == cases


def test_message_format_returns_first_match(spark):
    cases = {
        None: "empty",
        "": "empty",
        json_message(url=server_line()): "json",
        "{,,,,,,,": "json",
        server_line(url="a\tb\tc\td"): "nginx",
        tab_line(url="a,b,c,d,e,f,g"): "tsv",
        "a\tb\tc": "csv",
        "x - - [": "csv",
    }
    assert evaluate(spark, message_format(col("x")), cases) == cases
