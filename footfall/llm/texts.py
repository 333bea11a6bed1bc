"""Helpers for document DataFrames and for processing their text on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

ROW_KEY = "struct<doc_id: long, text_hash: long>"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def text_bytes() -> Column:
    """Return the sanitized text as UTF-8 bytes."""
    return sanitized_text().cast("binary")


def row_key() -> Column:
    """Build a join key that distinguishes rows with null or duplicate ids. As a struct, it is null-safe in joins."""
    # Cast to the type the key has when read from a table. Otherwise joining to that table adds another shuffle.
    return struct("doc_id", xxhash64(sanitized_text())).cast(ROW_KEY)


def pack_row(df: DataFrame, *exclude: str) -> Column:
    """Pack all columns except ``exclude`` into a ``row`` struct to avoid name collisions with temporary columns."""
    names = [name for name in df.columns if name.lower() not in exclude]
    return struct(*(col(f"`{name.replace('`', '``')}`") for name in names)).alias("row")


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing existing columns with the same names."""
    names = df.select(struct_col.alias("record")).schema["record"].dataType.names
    return df.select(pack_row(df, *names), struct_col.alias("record")).select(
        "row.*", "record.*"
    )


def byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def slice_by_bytes(values: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices of about ``target_bytes`` bytes each. Individual texts are never split."""
    return slice_by_key(byte_buffer(values)[1][:-1] // target_bytes)


def slice_by_key(keys: np.ndarray) -> Iterator[slice]:
    """Return one slice per run of consecutive equal ``keys``."""
    starts = run_starts(keys).tolist()
    return map(slice, starts, [*starts[1:], len(keys)])


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal ``keys``."""
    is_run_start = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)
