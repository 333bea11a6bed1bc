"""Batch jobs that load text lines into tables and count every input line by outcome."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, when

from footfall.operators import screening
from footfall.operators.detail import build_detail
from footfall.operators.requests import parse_requests
from footfall.settings import DEFAULT_SITE, Site
from footfall.sources import text
from footfall.sources.console import preview
from footfall.sources.day_tables import (
    repartition_by_day,
    repartition_by_hour,
    mark_day_closed,
    read_detail,
    write_day_partitions,
)
from footfall.workspace import cached


class RejectedLineError(ValueError):
    """Raised when the input contains a malformed line and the reject policy is set to fail."""


@dataclass(frozen=True)
class LoadCounts:
    """Line counts for a load. ``read`` is the sum of ``dropped``, ``rejected`` and ``stored``.

    Attributes:
        garbled: Number of lines written as text that will not round-trip because a field contains a delimiter.
        days: The day partitions of the detail table that were overwritten.
    """

    read: int
    dropped: int
    rejected: int
    stored: int
    garbled: int = 0
    days: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class RejectPolicy:
    """How to handle malformed lines in addition to counting them. Either option caches the parsed lines.

    Attributes:
        folder: Quarantine malformed lines here as text, overwriting those from the previous run.
        fail: Raise :class:`RejectedLineError` on any malformed line, before any output is overwritten.
    """

    folder: str | None = None
    fail: bool = False

    @contextmanager
    def applied(self, parsed: DataFrame) -> Iterator[DataFrame]:
        """Handle rejected lines and yield the parsed rows without the ``line`` column, parsing the input only once."""
        if self.folder is None and not self.fail:
            yield parsed.drop("line")
            return
        with cached(
            parsed.withColumn(
                "line", when(col("outcome") == screening.REJECTED, col("line"))
            )
        ) as cached_df:
            if self.folder is not None:
                text.write_lines(screening.rejected(cached_df), self.folder)
            if (
                self.fail
                and (first_rejected := screening.rejected(cached_df).first())
                is not None
            ):
                raise RejectedLineError(f"unreadable line: {first_rejected.line!r}")
            yield cached_df.drop("line")


COUNT_REJECTS = RejectPolicy()


@dataclass(frozen=True)
class DetailTarget:
    """Output location and write options for the detail table.

    Attributes:
        folder: Path of the detail table, gzip Parquet partitioned by day. Only the days in the input are
            overwritten, each in full, so the input must contain all lines for those days.
        csv_folder: Also write a CSV copy here, partitioned by day.
        replace_all: Overwrite the whole table instead of individual partitions.
        show: Print the schema and a sample of the written rows.
        only_days: Drop lines from all other days. A log file can include a few lines from the previous day,
            which would otherwise overwrite that day's entire partition.
    """

    folder: str
    csv_folder: str | None = None
    replace_all: bool = False
    show: bool = False
    only_days: Sequence[str] | None = None


def format_logs(
    lines: DataFrame,
    folder: str,
    site: Site = DEFAULT_SITE,
    rejects: RejectPolicy = COUNT_REJECTS,
) -> LoadCounts:
    """Run the first stage: overwrite ``folder`` with the time, referer, bytes and IP address of each log line."""
    with rejects.applied(screening.parse_access_lines(lines, site)) as parsed:
        return write_formatted_lines(parsed, folder)


def write_formatted_lines(parsed: DataFrame, folder: str) -> LoadCounts:
    """Overwrite ``folder`` with the lines accepted by the first stage."""
    observation = Observation()
    garbled_count = count_if(
        (col("outcome") == screening.ACCEPTED) & text.has_tab_or_newline()
    ).alias("garbled")
    text.write_formatted(
        screening.accepted(
            parsed.observe(observation, *_outcome_counts(), garbled_count)
        ),
        folder,
    )
    return LoadCounts(**observation.get)


def load_detail(
    formatted_lines: DataFrame,
    ip_ranges: DataFrame,
    target: DetailTarget,
    site: Site = DEFAULT_SITE,
    rejects: RejectPolicy = COUNT_REJECTS,
) -> LoadCounts:
    """Run the second stage: load tab-separated lines into the detail table, enriched with content item and region."""
    return _write_detail(
        screening.parse_formatted_lines(formatted_lines, site),
        ip_ranges,
        target,
        rejects,
    )


def load_access_logs(
    lines: DataFrame,
    ip_ranges: DataFrame,
    target: DetailTarget,
    site: Site = DEFAULT_SITE,
    rejects: RejectPolicy = COUNT_REJECTS,
    formatted_folder: str | None = None,
) -> LoadCounts:
    """Run both stages in one scan and one shuffle. Intermediate text is written only if ``formatted_folder`` is set."""
    counts = _write_detail(
        screening.parse_both_stages(lines, site), ip_ranges, target, rejects
    )
    if formatted_folder is not None:
        format_logs(lines, formatted_folder, site)
    return counts


def close_day(
    lines: DataFrame,
    ip_ranges: DataFrame,
    folder: str,
    day: str,
    site: Site = DEFAULT_SITE,
) -> LoadCounts:
    """Overwrite a day partition, including streamed visits, from its server logs and close it to streaming writes.

    This is a no-op if the logs have no rows for that day. Run it while the landing stream is stopped; rerun on failure.
    """
    counts = load_access_logs(
        lines, ip_ranges, DetailTarget(folder, only_days=[day]), site
    )
    if counts.stored:
        mark_day_closed(lines.sparkSession, folder, day)
    return counts


def restore_detail(
    export_lines: DataFrame, target: DetailTarget, rejects: RejectPolicy = COUNT_REJECTS
) -> LoadCounts:
    """Load a CSV export into the detail table, preserving the exported regions."""
    return _write_detail(
        screening.parse_export_lines(export_lines), None, target, rejects
    )


def load_requests(
    file_lines: DataFrame,
    folder: str,
    site: Site = DEFAULT_SITE,
    rejects: RejectPolicy = COUNT_REJECTS,
) -> LoadCounts:
    """Load full web and application server logs into the request table, overwriting the affected day partitions."""
    observation = Observation()
    with rejects.applied(parse_requests(file_lines, site)) as parsed:
        write_result = write_day_partitions(
            screening.accepted(
                repartition_by_day(parsed).observe(observation, *_outcome_counts())
            ),
            folder,
        )
    return LoadCounts(**observation.get, days=write_result.days)


def _write_detail(
    parsed_lines: DataFrame,
    ip_ranges: DataFrame | None,
    target: DetailTarget,
    rejects: RejectPolicy,
) -> LoadCounts:
    observation = Observation()
    with rejects.applied(parsed_lines) as parsed:
        detail = parsed if ip_ranges is None else build_detail(parsed, ip_ranges)
        if target.only_days is not None:
            detail = screening.mark_dropped_unless(
                detail, col("log_day").isin(*target.only_days)
            )
        # Count lines after the shuffle. Before it, a task retried after executor loss would double-count them.
        observed = repartition_by_hour(detail).observe(observation, *_outcome_counts())
        write_result = write_day_partitions(
            screening.accepted(observed), target.folder, replace_all=target.replace_all
        )

    if target.csv_folder is not None or target.show:
        stored_detail = read_detail(
            parsed_lines.sparkSession, target.folder, write_result.days
        )
        if target.csv_folder is not None:
            write_day_partitions(
                stored_detail, target.csv_folder, "csv", replace_all=target.replace_all
            )
        if target.show:
            preview(stored_detail)
    return LoadCounts(**observation.get, days=write_result.days)


def _outcome_counts() -> list[Column]:
    outcomes = {
        "dropped": screening.DROPPED,
        "rejected": screening.REJECTED,
        "stored": screening.ACCEPTED,
    }
    counts = [
        count_if(col("outcome") == outcome).alias(name)
        for name, outcome in outcomes.items()
    ]
    return [count("*").alias("read"), *counts]
