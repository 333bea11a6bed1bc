"""A small test dataset consisting mostly of edge cases. All data, including the corrupted text, is synthetic."""

import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow.parquet as pq

from footfall.sources.dataset import TABLES
from tests.support import (
    IP_RANGES,
    SITE,
    START_MS,
    arrival_time,
    arrow_table,
    json_message,
    server_line,
    tab_line,
)

PATHS = [
    *[
        "video/1",
        "video/2",
        "video/3/0",
        "code/1",
        "code/2",
        "learn/1",
        "article/4?from=x",
    ]
    * 3,
    *[
        "video/12?t=1",
        "video/12#x",
        "video/-5",
        "video/+007",
        "video/",
        "video",
        "video//",
        "/video/1",
        "",
        "/",
    ],
    *[
        "video//3",
        "Video/1",
        "video/١٢",
        "video/ 1",
        "video/1.0",
        "article/x",
        "course/list?c=a,b",
        "ceping/4",
    ],
    *[
        f"video/{2**63 - 1}",
        f"video/{2**63}",
        f"article/{2**63}",
        f"article/{'0' * 30}7",
        f"go?to={SITE}code/1",
    ],
]
URLS = [
    *(SITE + path for path in PATHS),
    *[
        "",
        "-",
        '"',
        "HTTPS://M.Example.COM:8080/a",
        "http://É.example.org?q",
        "ftp://example.com",
        "http://",
    ],
    *[
        "http://example.com#top",
        "http://notexample.com/",
        f"http://other.test/?u={SITE}video/9",
        "a\tb",
        "😀",
    ],
]
IPS = [
    *["1.0.0.1", "1.0.0.10", "1.1.255.255", "200.1.2.3"] * 6,
    *[
        "1.0.0.15",
        "2.0.0.1",
        "2.0.0.11",
        "2.0.0.21",
        "2.0.0.31",
        "2.0.0.41",
        "001.000.000.001",
        "010.1.1.1",
    ],
    *[
        "10.100.0.1",
        "10.1.2.3",
        "172.16.0.1",
        "172.32.0.1",
        "192.168.1.1",
        "127.0.0.1",
        "127.0.0.2",
        "0.0.0.0",
    ],
    *[
        "",
        "::1",
        "1.2.3",
        "1.2.3.4.5",
        "256.1.1.1",
        "1.0.0.1 ",
        "1.0.0.0001",
        "+1.0.0.1",
        "１.0.0.1",
        "～",
        "😀",
    ],
]
NUMBERS = [
    *["1", "61", "3000000000"] * 6,
    "0",
    "-7",
    "+8",
    "",
    "-",
    "1.5",
    "1e3",
    " 9",
    "0x1",
    "٣",
    str(2**63),
]
LOCAL_TIMES = [
    *[
        "2024-03-09 23:59:59",
        "2024-03-10 00:00:00",
        "2024-03-10 02:30:00",
        "2024-03-10 22:00:30",
    ]
    * 5,
    *[
        "2024-02-30 10:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 10:00:60",
        "2024-03-10T10:00:00",
        "2024-03-10",
    ],
    *[
        "2024-3-10 10:00:00",
        "1970-01-01 08:00:00",
        "1969-12-31 00:00:00",
        "1988-07-01 12:00:00",
        "10:00:00",
        "",
    ],
    *[
        "2024-03-10 10:00:00.5",
        "2024-03-10 10:00:00 ",
        "----------",
        "二〇二四/03%10=x",
        "0012-01-01 00:00:00",
    ],
]
SERVER_TIMES = [
    *[
        "[10/Mar/2024:22:00:00 +0800]",
        "[10/Mar/2024:02:30:00 +0800]",
        "[09/Mar/2024:23:59:59 -0330]",
    ]
    * 6,
    *[
        "[30/Feb/2024:00:00:00 +0800]",
        "[10/mar/2024:00:00:00 +0800]",
        "[10/Mar/2024:24:00:00 +0800]",
    ],
    *[
        "[10/Mar/2024:00:00:00 +0860]",
        "[10/Mar/2024:00:00:00 +1900]",
        "[10/Mar/2024:00:00:00 +0800",
        "- -",
    ],
    *[
        "[01/Jan/1970:07:59:59 +0800]",
        "[01/Jan/1970:08:00:00 +0800]",
        "[29/Dec/2024:12:00:00 -0000]",
    ],
]
TYPES = [
    *["video"] * 8,
    *["code", "learn", "article"] * 3,
    "",
    None,
    "VIDEO",
    "course",
    "a:b",
    "～",
    "😀",
]
IDS = [*[1, 2, 3] * 6, *range(4, 20), 0, 0, -5, 2**63 - 1]
CITIES = ["North", "North", "南, 省", "未知", "", None]
MALFORMED_JSON = [
    "{}",
    "{",
    json_message()[:-1],
    json_message() + " x",
    json_message() + ",null]} junk",
    json_message() + ',null],"x":[1',
    json_message() + '],"objects":[{"url":"1"},' + json_message(),
    json_message()[:-1] + ",}",
    json_message().replace('Given"', "Given\t"),
    json_message() + json_message(),
    json_message() + "," + json_message(),
    json_message().replace('"', "'"),
    json_message()[:-1] + ', "cmsId": 13, "city": null}',
    json_message().replace('"url"', '"URL"'),
]


def write_dataset(data_dir: Path, tables: Mapping[str, list[tuple]]) -> Path:
    """Write a dataset as Parquet files. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return data_dir


def make_edge_case_tables(seed: int = 0, size: int = 1500) -> dict[str, list[tuple]]:
    """Generate rows for every table by sampling the values defined above."""
    generator = _RowGenerator(seed)
    return {
        "access_lines": [generator.access_line(index) for index in range(size)],
        "formatted_lines": [(generator.tab_line(),) for _ in range(size)],
        "visit_detail": [
            row
            for _ in range(size)
            for row in [generator.detail()] * generator.choice([1, 1, 1, 2])
        ],
        "detail_csv_lines": [
            (generator.choice(["20240205", "007", ""]), generator.export_line())
            for _ in range(size)
        ],
        "raw_messages": [
            (*generator.position(index), generator.payload()) for index in range(size)
        ],
        "visit_messages": [
            (*generator.position(index), generator.payload()) for index in range(size)
        ],
        "visit_events": [
            (*generator.position(index), *generator.visit(index))
            for index in range(size)
        ],
        "ip_ranges": IP_RANGES,
        "stored_reports": [generator.report() for _ in range(40)],
        "serving_entries": list(
            {
                entry[:2]: entry for entry in (generator.entry() for _ in range(300))
            }.values()
        ),
        "visitor_labels": [
            (generator.choice([*IPS, None]), generator.choice([True, False, None]))
            for _ in range(30)
        ],
    }


class _RowGenerator(random.Random):
    def damaged(self, line: str, separator: str) -> str:
        truncated = line[: self.randrange(len(line) + 1)]
        return self.choice(
            [
                *[line] * 12,
                truncated,
                truncated + separator * 12,
                separator + line,
                line + separator + "x",
                "",
            ]
        )

    def server_line(self) -> str:
        fields = (self.choice(values) for values in (IPS, SERVER_TIMES, NUMBERS, URLS))
        return self.damaged(server_line(*fields), " ")

    def access_line(self, index: int) -> tuple:
        log_type = self.choice([*["nginx"] * 8, "tomcat", "NGINX"])
        return self.choice(["a.log", "b.log"]), index + 1, log_type, self.server_line()

    def tab_line(self) -> str:
        return self.damaged(
            tab_line(
                *(self.choice(values) for values in (LOCAL_TIMES, URLS, NUMBERS, IPS))
            ),
            "\t",
        )

    def csv_fields(self, time: str) -> list[str]:
        return [
            *(
                self.choice(values) or ""
                for values in (URLS, TYPES, NUMBERS, NUMBERS, IPS, CITIES)
            ),
            time,
        ]

    def export_line(self) -> str:
        fields = self.csv_fields(self.choice(LOCAL_TIMES))
        return self.damaged(
            ",".join(
                f'"{f}"' if "," in f or self.random() < 0.05 else f for f in fields
            ),
            ",",
        )

    def time_ms(self, elapsed_seconds: int) -> int:
        on_time_ms = START_MS + elapsed_seconds * 1000
        late_ms = on_time_ms - self.choice(
            [4_999, 5_000, 6_001, 60_000, 200_000, 86_400_000]
        )
        return self.choice(
            [
                *[on_time_ms] * 12,
                *[late_ms] * 4,
                on_time_ms // 60_000 * 60_000,
                on_time_ms // 1000,
                1,
                0,
                -1,
            ]
        )

    def json_message(self) -> str:
        cms_id_choices = [*IDS, *NUMBERS, None, 1.5, True, [1]]
        return json_message(
            url=self.choice([*URLS, None]),
            cmsType=self.choice(TYPES),
            cmsId=self.choice(cms_id_choices),
            traffic=self.choice([61, 61, 61, "61", None, "n/a"]),
            ip=self.choice([*IPS, None]),
            city=self.choice([*CITIES, 0, False, {"a": [1, "b"]}, " padded\n"]),
            time=self.choice(
                [*[self.time_ms(self.randrange(900))] * 9, str(START_MS), None]
            ),
            extra={"time": 5},
        )

    def payload(self) -> str | None:
        time = self.choice(
            [str(self.time_ms(self.randrange(900))), self.choice(LOCAL_TIMES)]
        )
        csv_line = self.damaged(
            self.choice([",", " , "]).join(self.csv_fields(time)), ","
        )
        text = self.choice(
            [
                *[self.server_line(), self.tab_line(), csv_line, self.json_message()]
                * 9,
                *MALFORMED_JSON,
            ]
        )
        return self.choice([*[text] * 20, f" \x01{text}\r\n", f" {text}", None])

    def position(self, index: int) -> tuple:
        return (
            self.randrange(3),
            index * 9_001,
            arrival_time(1500 + index + self.uniform(-30, 30)),
        )

    def visit(self, index: int) -> tuple:
        field_choices = (
            [*URLS, None],
            TYPES,
            IDS,
            [61, -7, 2**33],
            [*IPS, None],
            CITIES,
        )
        return *(self.choice(values) for values in field_choices), self.time_ms(index)

    def detail(self) -> tuple:
        day = self.choice(["02-28", "02-29", "03-01", "03-07", "03-08", "03-10"])
        time_of_day = f"{self.choice([0, 1, 2, 3, 23]):02}:{self.choice([0, 15, 30, 59]):02}:{self.choice([0, 1]):02}"
        time = self.choice(
            [*[f"2024-{day} {time_of_day}"] * 4, self.choice(LOCAL_TIMES)]
        )
        field_choices = (
            [*URLS, None],
            TYPES,
            [*IDS, None],
            [61, 61, -70, 2**33, None],
            [*IPS, None],
            CITIES,
        )
        return (
            *(self.choice(values) for values in field_choices),
            time,
            time[:10].replace("-", ""),
        )

    def report(self) -> tuple:
        field_choices = (
            ["video", "video_city", "code", "ip"],
            ["20240310", "20240230", "", "20230101"],
            [1, None],
        )
        return (
            *(self.choice(values) for values in (*field_choices, CITIES, ["", None])),
            5,
            self.choice([1, None]),
        )

    def entry(self) -> tuple:
        window_end = self.choice(
            [
                "2024-03-10_22:05",
                "2024-03-10_22:05",
                "2024-03-10_02:30",
                "2024-02-30_10:00",
            ]
        )
        item = self.choice(
            ["video:1", "video:007", f"video:{2**63}", "video:-1", ":1", "a:b:1"]
        )
        suffix = self.choice(["", ":5m", ":1m"])
        key, key_type, field = self.choice(
            [
                (
                    f"realtime:pv:uv:{item}:{window_end}{suffix}",
                    "hash",
                    self.choice(["pv", "uv", "x"]),
                ),
                (
                    f"realtime:topn:video:{window_end}",
                    self.choice(["zset"] * 9 + ["hash"]),
                    str(self.choice(IDS)),
                ),
                (
                    f"{self.choice(['realtime', 'REALTIME'])}:online:{window_end}",
                    "string",
                    "",
                ),
            ]
        )
        now_ms = 1_710_091_800_000
        return (
            key,
            field,
            key_type,
            self.randrange(3),
            self.choice([None, 0, now_ms, now_ms + 1, now_ms + 1999]),
        )
