"""Console output for inspecting data while developing or operating a job."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from footfall.sources.history_tables import HistoryTable


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the schema and the first ``n`` rows of ``df``."""
    df.printSchema()
    df.show(n, truncate=False)


def console_sink(stream: DataFrame, n: int = 20) -> DataStreamWriter:
    """Return a stream writer that prints the first ``n`` rows of every micro-batch."""
    return stream.writeStream.format("console").options(numRows=n, truncate=False)


class ConsolePreviewHistory:
    """History table wrapper that appends each batch in full, then prints its first rows under a title."""

    def __init__(self, table: HistoryTable, title: str):
        self._table = table
        self._title = title

    def append(self, df: DataFrame, write_id: str) -> None:
        self._table.append(df, write_id)
        print(self._title)
        df.show(truncate=False)
