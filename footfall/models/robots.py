"""Telling robots from people by how they behave, so that rankings can leave robots out."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    isnull,
    lit,
    log,
    log1p,
    right,
    stddev_pop,
    try_divide,
    when,
)

from footfall.analytics.timeline import DAY_SECONDS
from footfall.functions.times import to_local_seconds, parse_local_time
from footfall.operators.joins import skew_safe_join
from footfall.operators.quality import is_content, is_identified
from footfall.workspace import materialize

# Addresses ending in these characters are held out of training. The split is the same in every run.
HOLDOUT_IP_SUFFIXES = ("1", "4", "7")

_NIGHT_END_HOUR = 7


@dataclass(frozen=True)
class RobotScores:
    """The outcome of :func:`score_robots`.

    Attributes:
        visitors: ``ip``, its label ``is_robot``, ``label_use`` (``train``, ``test`` or ``unlabelled``) and a
            ``robot_score`` from 0 to 1.
        test_auc: The chance that a held-out robot outscores a held-out person; None unless there are both.
    """

    visitors: DataFrame
    test_auc: float | None


def score_robots(detail: DataFrame, labels: DataFrame) -> RobotScores:
    """Fit a logistic regression to the training labels and score every visitor.

    Without examples of both classes there is nothing to learn, and every visitor scores one half.
    """
    label_use = (
        when(isnull("is_robot"), "unlabelled")
        .when(right("ip", lit(1)).isin(*HOLDOUT_IP_SUFFIXES), "test")
        .otherwise("train")
    )
    visitors = (
        behaviour(detail)
        .join(get_consistent_labels(labels), "ip", "left")
        .withColumn("label_use", label_use)
    )
    visitors = materialize(visitors, "behaviour")
    classes = dict(
        visitors.groupBy("label_use").agg(count_distinct("is_robot")).collect()
    )
    score = (
        _fit_logistic_regression(visitors.filter(col("label_use") == "train"))
        if classes.get("train") == 2
        else lit(0.5)
    )
    scored = visitors.select("ip", "is_robot", "label_use", score.alias("robot_score"))

    test_auc = None
    if classes.get("test") == 2:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="robot_score", numBins=0
        )
        test_auc = evaluator.evaluate(
            scored.filter(col("label_use") == "test").select("robot_score", _label())
        )
    return RobotScores(scored, test_auc)


def exclude_robots(
    detail: DataFrame, visitors: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """The requests of everyone not labelled as a robot or, lacking a label, scored above ``threshold``."""
    robots = visitors.filter(coalesce("is_robot", col("robot_score") > threshold))
    return skew_safe_join(detail, robots.select("ip"), ["ip"], "left_anti").select(
        detail.columns
    )


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """One label per address. Addresses judged both ways get none."""
    verdicts = labels.groupBy("ip").agg(
        bool_and("is_robot").alias("is_robot"), bool_or("is_robot").alias("_ever")
    )
    return verdicts.filter(col("is_robot") == col("_ever")).drop("_ever")


def behaviour(detail: DataFrame) -> DataFrame:
    """Each visitor's ``features``. Robots ask quickly and at all hours, and seldom for the same item twice.

    All features are sums over minutes or items, so no visitor's requests are ever gathered in one place.
    """
    requests = detail.filter(is_identified()).withColumn(
        "seconds", to_local_seconds(parse_local_time(col("log_time")))
    )
    minutes = requests.groupBy(
        "ip", (col("seconds") - col("seconds") % 60).alias("minute")
    ).agg(
        count("*").alias("hits"),
        (F.max("seconds") - F.min("seconds")).alias("busy_seconds"),
    )
    at_night = col("minute") % DAY_SECONDS < _NIGHT_END_HOUR * 3600
    pace = minutes.groupBy("ip").agg(
        log(F.sum("hits")).alias("volume"),
        log(avg("hits")).alias("usual_rate"),
        log(F.max("hits")).alias("peak_rate"),
        log1p(
            coalesce(try_divide(F.sum("busy_seconds"), F.sum(col("hits") - 1)), lit(60))
        ).alias("pause"),
        (stddev_pop("hits") / avg("hits")).alias("unevenness"),
        (F.sum(when(at_night, col("hits")).otherwise(0)) / F.sum("hits")).alias(
            "night_share"
        ),
    )
    items = requests.groupBy("ip", "cms_type", "cms_id").agg(count("*").alias("hits"))
    taste = items.groupBy("ip").agg(
        (count("*") / F.sum("hits")).alias("variety"),
        (F.sum(when(is_content(), col("hits") - 1).otherwise(0)) / F.sum("hits")).alias(
            "revisit_share"
        ),
    )
    visitors = pace.join(taste, "ip")
    return visitors.select("ip", array(visitors.drop("ip").columns).alias("features"))


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """The fitted model as a plain expression over ``features``, so that scoring runs in generated code."""
    training = examples.select(array_to_vector("features").alias("features"), _label())
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
    terms = (
        col("features")[at] * float(weight)
        for at, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _label() -> Column:
    return col("is_robot").cast("double").alias("label")
