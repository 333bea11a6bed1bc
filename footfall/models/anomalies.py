"""Per-minute anomaly detection on live traffic for the site, its items and its regions.

Site traffic is compared with a rolling median of the preceding minutes, so spikes and outages are detected at any
time of day and as the site grows. Items and regions are compared with their baseline share of that minute's requests,
so a site-wide change raises one alert rather than thousands.

Hit counts are overdispersed because one page visit makes several requests, so they are modelled as negative binomial
with each subject's historical dispersion. The score is the deviance residual (the signed square root of the
deviance). It reads like a z-score but remains reliable for low-traffic items.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    log1p,
    log2,
    median,
    percentile,
    sequence,
    signum,
    sqrt,
    struct,
    when,
)

from footfall.analytics.timeline import timed
from footfall.functions.addresses import or_unknown
from footfall.metrics.windows import (
    WINDOW_COLUMNS,
    WindowMetric,
    group_by_window,
    add_minutes,
    period_start,
    total_hits,
)
from footfall.operators.joins import ROW_OVERHEAD_BYTES, skew_safe_join
from footfall.operators.quality import is_content
from footfall.operators.salting import with_group_totals
from footfall.workspace import materialize

SITE, ITEM, REGION = "site", "item", "region"

_SUBJECT_KEYS = ["dimension", "subject"]

# Independent (Poisson) requests have a dispersion of 1, which the negative binomial reaches only in the limit.
_MIN_DISPERSION = 1.001
# Tolerated relative drift in site traffic from one minute to the next.
_DRIFT = 0.1


@dataclass(frozen=True)
class NormalTraffic:
    """Traffic baseline estimated from historical requests.

    Attributes:
        subjects: Each item's and region's ``share`` of requests and its dispersion (``burstiness``): the variance
            of its hits per minute relative to the Poisson variance.
        unseen_share: Default share for a subject missing from the history, equivalent to half a request.
        usual_burstiness: Mean dispersion over all subjects. Used as a lower bound, because rare subjects have too
            little data for a reliable estimate.
        site_rate: Mean site-wide hits per minute, excluding minutes with no hits.
    """

    subjects: DataFrame
    unseen_share: float
    usual_burstiness: float
    site_rate: float

    @classmethod
    def learn(cls, detail: DataFrame) -> "NormalTraffic":
        """Estimate the baseline from ``detail``."""
        requests = timed(detail).select(
            floor(col("seconds") / 60).alias("minute"), inline(_request_subjects())
        )
        counts = materialize(
            requests.groupBy("minute", *_SUBJECT_KEYS).agg(count("*").alias("hits")),
            "minutes",
        )
        site = counts.groupBy("minute").agg(_site_hits())
        hits = col("hits").cast("double")
        site_hits = col("site_hits").cast("double")
        num_minutes, total, site_sum_sq = site.agg(
            count("*"), F.sum(site_hits), F.sum(site_hits * site_hits)
        ).first()

        # Expand the residual sum of squares algebraically so that only minutes with hits are needed.
        share = F.sum(hits) / (total or 1.0)
        residual_sum_sq = (
            F.sum(hits * hits)
            - 2 * share * F.sum(hits * site_hits)
            + share * share * (site_sum_sq or 0.0)
        )
        dispersion = greatest(residual_sum_sq / F.sum(hits), lit(_MIN_DISPERSION))
        subjects = skew_safe_join(
            counts, site, ["minute"], lookup_bytes=num_minutes * ROW_OVERHEAD_BYTES
        ).groupBy(_SUBJECT_KEYS)
        subjects = materialize(
            subjects.agg(share.alias("share"), dispersion.alias("burstiness")),
            "normal-traffic",
        )
        mean_dispersion = subjects.agg(avg("burstiness")).first()[0] or _MIN_DISPERSION
        return cls(
            subjects,
            0.5 / (total or 1.0),
            mean_dispersion,
            total / num_minutes if num_minutes else 1.0,
        )


@dataclass(frozen=True)
class AnomalyScores(WindowMetric):
    """Per-minute ``hits``, ``expected_hits``, ``score`` and ``is_alert`` for the site and each item and region.

    Spikes have positive scores and drops have negative scores. A minute with zero hits is scored for every item and
    region where that could raise an alert, and for the site if it had traffic in the previous ``memory`` minutes.
    """

    normal: NormalTraffic
    threshold: float = 5.0
    memory: int = 15
    minutes = 1
    keys = ("cms_type", "cms_id", "city")

    def accumulate(self, visits: DataFrame) -> DataFrame:
        # Also count each visit in later site windows, keyed by lag (``age``), so every window has its lookback history.
        lags = array(
            *(_subject_struct(SITE, lit(""), lag) for lag in range(self.memory + 1))
        )
        if visits.isStreaming:
            subject_hits = visits.select("*", inline(concat(_request_subjects(), lags)))
        else:
            site = visits.groupBy(period_start().alias("time_ms")).agg(total_hits())
            first_ms, last_ms = _get_active_time_range(site)
            site = site.filter(col("time_ms") >= first_ms).select("*", inline(lags))
            site = site.filter(add_minutes(col("time_ms"), col("age")) <= last_ms)
            subject_hits = visits.select(
                "time_ms", "hits", inline(_request_subjects())
            ).unionByName(site)
        bounds = {
            bound: add_minutes(period_start(), col("age") + offset)
            for offset, bound in enumerate(WINDOW_COLUMNS)
        }
        return group_by_window(
            subject_hits.withColumns(bounds), *_SUBJECT_KEYS, "age"
        ).agg(total_hits())

    def finish(self, closed: DataFrame) -> DataFrame:
        is_site = col("dimension") == SITE
        expected = self._expect_site(closed.filter(is_site)).unionByName(
            self._expect_subjects(closed.filter(~is_site))
        )
        score = _signed_deviance(col("hits"), col("expected_hits"), col("burstiness"))
        scored = expected.select(
            *WINDOW_COLUMNS,
            *_SUBJECT_KEYS,
            "hits",
            "expected_hits",
            score.alias("score")
        )
        return scored.withColumn("is_alert", F.abs("score") >= self.threshold)

    def _expect_site(self, lagged_counts: DataFrame) -> DataFrame:
        """Compute expected site hits as the median over the lookback window.

        The baseline rate replaces the current minute in the median, so it dominates only during warm-up.
        """
        is_current = col("age") == 0
        median_hits = median(
            when(is_current, self.normal.site_rate).otherwise(col("hits"))
        )
        return lagged_counts.groupBy(*WINDOW_COLUMNS, *_SUBJECT_KEYS).agg(
            F.sum(when(is_current, col("hits")).otherwise(0)).alias("hits"),
            median_hits.alias("expected_hits"),
            (self.normal.usual_burstiness + _DRIFT**2 * median_hits).alias(
                "burstiness"
            ),
        )

    def _expect_subjects(self, counts: DataFrame) -> DataFrame:
        mean_dispersion = self.normal.usual_burstiness
        subjects = self.normal.subjects.withColumn(
            "burstiness", greatest("burstiness", lit(mean_dispersion))
        )
        zero_counts = self._audible(
            subjects, counts.groupBy(*WINDOW_COLUMNS).agg(_site_hits())
        ).withColumn("hits", lit(0))
        counts = (
            counts.drop("age")
            .unionByName(zero_counts)
            .groupBy(*WINDOW_COLUMNS, *_SUBJECT_KEYS)
            .agg(total_hits())
        )
        return (
            with_group_totals(
                counts, ["window_start"], _site_hits(), spread_by="subject"
            )
            .join(subjects, _SUBJECT_KEYS, "left")
            .fillna({"share": self.normal.unseen_share, "burstiness": mean_dispersion})
            .withColumn("expected_hits", col("share") * col("site_hits"))
            .drop("share", "site_hits")
        )

    def _audible(self, subjects: DataFrame, site: DataFrame) -> DataFrame:
        """Return the (window, subject) pairs for which zero hits would raise an alert.

        Each subject requires a minimum number of site hits. Joining on its log2 bucket avoids a cross join.
        """
        overdispersion = col("burstiness") - 1
        min_site_hits = (
            self.threshold**2
            * overdispersion
            / (2 * log1p(overdispersion) * col("share"))
        )
        subjects = subjects.withColumns(
            {
                "needed": min_site_hits,
                "scale": floor(log2(greatest(min_site_hits, lit(1)))),
            }
        )
        site_buckets = site.withColumn(
            "scale", explode(sequence(lit(0), ceil(log2("site_hits"))))
        )
        pairs = skew_safe_join(
            subjects, site_buckets, ["scale"], where=col("site_hits") >= col("needed")
        )
        return pairs.select(*WINDOW_COLUMNS, *_SUBJECT_KEYS)


def _get_active_time_range(site: DataFrame) -> tuple[int, int]:
    """Return the first and last minute with substantial traffic. Sparse events outside this range are not an outage."""
    p10_hits = site.agg(percentile("hits", 0.1, col("hits"))).first()[0] or 0
    first_ms, last_ms = (
        site.filter(col("hits") >= p10_hits / 4)
        .agg(F.min("time_ms"), F.max("time_ms"))
        .first()
    )
    return first_ms or 0, last_ms or 0


def _signed_deviance(hits: Column, expected: Column, dispersion: Column) -> Column:
    size = expected / (dispersion - 1)
    log_ratio_term = when(hits > 0, hits * log(hits / expected)).otherwise(0)
    deviance = 2 * (
        log_ratio_term - (hits + size) * log1p((hits - expected) / (expected + size))
    )
    return signum(hits - expected) * sqrt(greatest(deviance, lit(0.0)))


def _subject_struct(dimension: str, name: Column, lag: int = 0) -> Column:
    return struct(
        lit(dimension).alias("dimension"), name.alias("subject"), lit(lag).alias("age")
    )


def _request_subjects() -> Column:
    """Return an array of a request's subjects: its region and, for content pages, its item as ``type:id``."""
    region = _subject_struct(REGION, or_unknown(col("city")))
    content = _subject_struct(
        ITEM, concat_ws(":", "cms_type", col("cms_id").cast("string"))
    )
    return when(is_content(), array(region, content)).otherwise(array(region))


def _site_hits() -> Column:
    """Sum region hits to get the site total, since every request has exactly one region."""
    return F.sum(when(col("dimension") == REGION, col("hits"))).alias("site_hits")
