"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Temporary column names that the operators use internally and do not add to their output.
INTERNAL_COLUMN_NAMES = [
    "row",
    "key",
    "record",
    "group",
    "_salt",
    "text_hash",
    "spans",
    "measured",
    "place",
    "dotted.name",
]


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = ("ta", "ri", "mo", "né", "sul", "ke", "vor", "bi"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return documents covering nulls, empty and very long texts, and duplicate texts, rows and ids."""
    shared_text = generate_text(1, 60)
    special_chars = "ΟΔΟΣ İstanbul e\u0301 省份，城市。 😀 \U00020000 \x00\x1c\x85\xa0\u2028 it's  <|endoftext|>\n\n "
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, "One"),
        (5, "two WORDS"),
        (6, shared_text),
        (7, shared_text),
        (7, shared_text),
        (7, generate_text(2, 40)),
        (None, shared_text),
        (None, generate_text(3, 30)),
        (None, None),
        (-8, special_chars + generate_text(4, 30)),
        (2**62, f"{generate_text(5, 30_000)} {shared_text}"),
        (10, "a" * 70_000),
        (11, "a" * 300),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows with extra columns that collide with internal column names."""
    return make_df(spark, rows, "doc_id long, text string").withColumns(
        {name: lit("x") for name in INTERNAL_COLUMN_NAMES}
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    neighbours, components = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for node in nodes:
        component, frontier = set(), {node} - components.keys()
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours[member] for member in frontier)) - component
            )
        components |= dict.fromkeys(component, component)
    return components


def run_sql(data_dir: Path, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(sql).fetchall()
