"""Tests for content classification, the region join, and batch and streaming cleaning. Malformed lines are synthetic."""

import ipaddress
import json

import pytest
from pyspark.sql.functions import col

from footfall import Site, schemas
from footfall.operators import cleaning, content, quality, regions, screening
from footfall.sources.ip_ranges import parse_range_lines, read_ip_ranges
from tests.odd_dataset import MALFORMED_JSON, IPS
from tests.support import (
    SITE,
    START_MS,
    to_multiset,
    make_visit_event,
    make_df,
    json_message,
    make_lines_df,
    messages,
    physical_plan,
    collect_rows,
    server_line,
    tab_line,
)

# Each case is (path after the site prefix, expected batch (type, ID), expected streaming (type, ID)).
CLASSIFICATION_CASES = [
    ("video/12", ("video", 12), ("video", 12)),
    ("video/12/?a=b", ("video", 12), ("video", 12)),
    ("video/12?t=1", ("video", 0), ("video", 12)),
    ("learn/12#x", ("learn", 0), ("learn", 12)),
    ("article/47?from=x", ("article", 47), ("article", 47)),
    ("article/publish", ("article", 0), ("article", 0)),
    ("course/41", ("course", 0), ("course", 0)),
    ("video/", ("", 0), ("video", 0)),
    ("code/-5", ("code", -5), ("code", -5)),
    (f"video/{2**63}", ("video", 0), ("video", 0)),
    (f"article/{2**63}", (None, None), ("", 0)),
    ("", ("", 0), ("", 0)),
]


def test_strict_and_lenient_url_classification(spark):
    urls = make_df(
        spark, [(SITE + path,) for path, _, _ in CLASSIFICATION_CASES], "url string"
    )
    assert to_multiset(content.classify_strict(urls)) == to_multiset(
        (SITE + path, *item) for path, item, _ in CLASSIFICATION_CASES
    )
    assert to_multiset(content.classify_lenient(urls)) == to_multiset(
        (SITE + path, *item) for path, _, item in CLASSIFICATION_CASES
    )


def test_site_prefix_matches_as_literal_substring(spark):
    urls = make_df(
        spark,
        [("x?to=https://a.b/video/1",), ("https://aXb/video/1",), (None,)],
        "url string",
    )
    classified_df = content.classify_strict(urls, Site(prefix="https://a.b/"))
    assert [row[1:] for row in collect_rows(classified_df)] == [
        ("video", 1),
        ("", 0),
        ("", 0),
    ]


def test_ip_lookup_matches_only_within_inclusive_bounds(spark, ip_ranges):
    expected = {
        "1.0.0.0": "North",
        "1.0.0.9": "North",
        "1.0.0.10": "Town",
        "1.1.0.0": "Land",
        "1.2.0.5": "Land",
    }
    expected |= {"0.0.0.0": "0", "255.255.255.255": "南, 省", "010.0.0.1": "Intranet"}
    expected |= dict.fromkeys(
        ["0.255.255.255", "1.0.0.11", "1.2.0.6", "2.0.0.1", "2.0.0.21", "::1", None],
        "未知",
    )
    requests = make_df(spark, [(ip,) for ip in expected] * 2, "ip string")
    assert to_multiset(regions.with_city(requests, ip_ranges)) == to_multiset(
        [*expected.items()] * 2
    )


def test_range_join_above_broadcast_limit_matches_broadcast_join(spark, ip_ranges):
    requests = make_df(spark, [(ip,) for ip in IPS], "ip string").repartition(5)
    values = {"region": col("region")}
    broadcast_df = regions.join_ip_ranges(requests, ip_ranges, values)
    shuffled_df = regions.join_ip_ranges(
        requests, ip_ranges, values, broadcast_limit_bytes=100
    )

    assert to_multiset(shuffled_df) == to_multiset(broadcast_df)
    assert "BroadcastHashJoin" in physical_plan(broadcast_df)
    assert "Broadcast" not in physical_plan(shuffled_df)


def test_ip_lookup_handles_subnet_with_many_ranges(spark):
    network = 5 << 24
    narrow = [
        (network + 300 + 7 * i, network + 304 + 7 * i, f"narrow {i}")
        for i in range(400)
    ]
    wide = [
        (network - 70_000, network + 299, "into it"),
        (network + 65_000, network + 200_000, "out of it"),
    ]
    ranges = [(0, 2**16, "elsewhere"), *narrow, *wide]
    boundary_ips = [
        bound + delta
        for start, end, _ in ranges
        for bound in (start + 1, end)
        for delta in (-1, 0, 1)
    ]
    expected = [
        (
            str(ipaddress.ip_address(ip_num)),
            next((name for start, end, name in ranges if start <= ip_num <= end), ""),
        )
        for ip_num in [
            *boundary_ips,
            network - 1,
            network,
            network + 2**16 - 1,
            network + 2**16,
        ]
    ]
    requests = make_df(spark, [(ip,) for ip, _ in expected], "ip string")
    assert to_multiset(
        regions.with_full_region(requests, make_df(spark, ranges, schemas.IP_RANGES))
    ) == to_multiset(expected)


def test_parses_ip_ranges_from_text_lines(spark):
    lines = [
        "# made up",
        "1.0.0.0|1.0.0.255|Land|0|North|Town|Fibre",
        "2.0.0.9|2.0.0.0|Backwards",
        "",
    ]
    assert collect_rows(parse_range_lines(make_lines_df(spark, lines))) == [
        (2**24, 2**24 + 255, "Land|0|North|Town|Fibre")
    ]


@pytest.mark.parametrize(
    "second", ["1.9.0.0|1.9.0.9", "2.0.0.5|2.0.0.9", "1.0.0.0|2.0.0.5"]
)
def test_rejects_overlapping_ip_ranges(spark, tmp_path, second):
    (tmp_path / "ranges.txt").write_text(
        f"1.0.0.0|2.0.0.5|Wide\n1.5.0.0|1.4.0.0|Backwards\n{second}|Second"
    )
    with pytest.raises(ValueError, match="overlap"):
        read_ip_ranges(spark, str(tmp_path / "ranges.txt"))


def test_adjacent_ip_ranges_do_not_overlap(ip_ranges):
    assert regions.find_overlapping_ranges(ip_ranges).isEmpty()


def test_parse_access_lines_keeps_invalid_values_and_drops_only_noise(spark):
    expected = {
        server_line(time="[10/Mar/2024:09:00:00 -0500]"): (
            "2024-03-10 22:00:00",
            "accepted",
        ),
        server_line(time="[30/Feb/2024:09:00:00 +0800]"): (
            "1970-01-01 08:00:00",
            "accepted",
        ),
        server_line(ip="10.1.1.1", traffic="-", url=""): (
            "2024-03-10 22:00:00",
            "accepted",
        ),
        server_line(ip="10.100.0.1"): ("2024-03-10 22:00:00", "dropped"),
        server_line(url="-"): ("2024-03-10 22:00:00", "dropped"),
        "cut short" + " " * 20: ("1970-01-01 08:00:00", "rejected"),
    }
    parsed_df = screening.parse_access_lines(make_lines_df(spark, expected))
    assert {
        row.line: (row.log_time, row.outcome) for row in parsed_df.collect()
    } == expected


def test_parse_formatted_lines_rejects_unparseable_fields(spark):
    valid = [
        tab_line(),
        tab_line() + "\textra",
        tab_line(time="2024-02-30"),
        tab_line(url="-", ip="10.100.0.1"),
    ]
    invalid = [
        tab_line(ip=""),
        tab_line(time="22:00:00"),
        tab_line(traffic=" 1"),
        tab_line(url=f"{SITE}article/{2**63}"),
    ]
    parsed_df = screening.parse_formatted_lines(make_lines_df(spark, valid + invalid))
    assert to_multiset(screening.rejected(parsed_df)) == to_multiset(
        (line,) for line in invalid
    )
    days = [row.log_day for row in screening.accepted(parsed_df).collect()]
    assert days == ["20240310", "20240310", "20240230", "20240310"]


def test_parse_export_lines_rejects_partially_quoted_fields(spark):
    lines = [
        '"a,b",video,"1",2,,"",x',
        'a"b,video,1,2,,,x',
        '"a"b,video,1,2,,,x',
        "a,video,1,2,,,x,",
        "a,video,,2,,,x",
    ]
    parsed_df = screening.parse_export_lines(
        make_df(spark, [("007", line) for line in lines], schemas.DAY_LINES)
    )
    assert collect_rows(screening.accepted(parsed_df)) == [
        ("a,b", "video", 1, 2, "", "", "x", "007")
    ]


def test_mixed_messages_derive_or_preserve_fields_by_format(spark, ip_ranges):
    url = f"{SITE}video/12"
    padded_csv = f" {url}, code ,7,x,1.0.0.1,Given,5 "
    payloads = [
        server_line(),
        tab_line(time="soon"),
        padded_csv,
        json_message(cmsId=8),
        None,
    ]
    visits = cleaning.clean_mixed_messages(
        make_df(spark, messages(payloads), schemas.MESSAGES), ip_ranges
    )
    assert sorted(collect_rows(visits.select("offset_no", *schemas.VISITS.names))) == [
        (0, url, "video", 12, 100, "1.0.0.1", "North", START_MS),
        (1, url, "video", 12, 100, "1.0.0.1", "North", START_MS),
        (2, url, "code", 7, 0, "1.0.0.1", "Given", 5),
        (3, url, "video", 8, 100, "1.0.0.1", "Given", START_MS),
    ]


def test_json_requires_single_valid_object_and_integer_numeric_fields(spark):
    payloads = [
        *MALFORMED_JSON,
        json_message(traffic=1.0),
        json_message(cmsId="x"),
        json_message(cmsId="14", city=[1, 2]),
    ]
    visits = cleaning.clean_json_messages(
        make_df(spark, messages(payloads), schemas.MESSAGES)
    )
    assert to_multiset(visits.select("cms_id", "city")) == to_multiset(
        [(13, None), (14, "[1,2]")]
    )


def test_encoded_visits_round_trip_with_unquoted_numbers_and_omitted_nulls(spark):
    visit = ('a"b\\\n省😀', None, 2**63 - 1, -1, "1.0.0.1", "", START_MS)
    encoded_df = cleaning.encode_visits(make_df(spark, [visit], schemas.VISITS))
    expected = {
        "url": visit[0],
        "cmsId": 2**63 - 1,
        "traffic": -1,
        "ip": "1.0.0.1",
        "city": "",
        "time": START_MS,
    }
    assert json.loads(encoded_df.first().payload) == expected
    assert collect_rows(cleaning.read_encoded_visits(encoded_df)) == [visit]


@pytest.mark.parametrize(
    ("checks", "reasons"),
    [
        ({}, ["internal_ip", "invalid_ip"]),
        ({"check_type": True}, ["bad_type", "internal_ip", "invalid_ip"]),
        (
            {"check_type": True, "check_id": True},
            ["bad_id", "bad_type", "internal_ip", "invalid_ip"],
        ),
    ],
)
def test_quality_gate_either_accepts_or_rejects_each_visit(spark, checks, reasons):
    events = [
        make_visit_event(0),
        make_visit_event(1, ip=None),
        make_visit_event(2, ip="::1"),
        make_visit_event(3, cms_type=None),
        make_visit_event(4, cms_id=0),
    ]
    visits = make_df(spark, events, schemas.VISIT_EVENTS)
    failed_df = (
        quality.with_quality_verdict(visits, **checks)
        .filter(col("gate") == "failed")
        .drop("gate")
    )
    assert sorted(row.verdict for row in failed_df.collect()) == reasons
    assert to_multiset(quality.filter_accepted_visits(visits, **checks)) + to_multiset(
        failed_df.drop("verdict")
    ) == to_multiset(visits)
