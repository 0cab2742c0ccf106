"""Models trained on the postings: forecasts, dispute scores, account segments and tag association rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import all_not_null
from tablewright.functions.dates import timestamp_ntz_literal, to_day
from tablewright.functions.numbers import (
    exact_sum,
    zero_if_null,
    integer_divide,
    safe_divide,
)
from tablewright.models.baskets import mine_association_rules
from tablewright.models.forecast import forecast_weekly
from tablewright.models.scoring import Scorecard
from tablewright.models.segments import segment
from tablewright.plans.ledger import load_raw_postings

__all__ = [
    "forecast_daily_postings",
    "score_disputes",
    "segment_accounts",
    "association_rules",
]

FIRST_PREDICTED_DAY = date(2024, 3, 1)


def forecast_daily_postings(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_PREDICTED_DAY,
    days: int = 14,
) -> DataFrame:
    """Forecast each channel's daily posting count from ``start`` and return it alongside the actual count.

    The forecast uses only postings before ``start``.
    """
    postings = load_raw_postings(spark, data_dir, "channel", "posted_at")
    last_day = F.date_add(F.lit(start), days - 1)
    day = F.col("day")
    daily_counts = (
        postings.select("posting_id", "channel", to_day("posted_at").alias("day"))
        .filter(day <= last_day)
        .distinct()
        .groupBy("channel", "day")
        .count()
    )
    # Each channel's map holds at most one entry per calendar day.
    series = (
        daily_counts.groupBy("channel")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "count"))).alias(
                "counts"
            ),
            F.min("day").alias("since"),
        )
        .filter(F.col("since") < start)
        .withColumn("first_day", postings.agg(to_day(F.min("posted_at"))).scalar())
        .withColumn("day", F.explode(F.sequence("first_day", last_day)))
        .select(
            "channel",
            "day",
            zero_if_null(F.try_element_at("counts", "day")).alias("actual"),
        )
        .withColumn("history", F.when(day < start, F.col("actual")))
    )
    predictions = forecast_weekly(series, ["channel"], "day", "history").filter(
        day >= start
    )
    return predictions.select(
        "channel", day.alias("forecast_day"), "actual", "history_mean", "forecast"
    )


def score_disputes(
    spark: SparkSession, data_dir: str, start: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Predict the dispute probability of each posting from ``start`` onward, training on earlier labeled postings."""
    postings = load_raw_postings(
        spark,
        data_dir,
        "posted_at",
        "amount",
        "kind",
        "channel",
        "currency",
        "disputed",
    ).distinct()
    features = {
        "kind": F.col("kind"),
        "channel": F.col("channel"),
        "currency": F.col("currency"),
        "size": F.floor(F.log1p(F.abs("amount"))),
        "time_of_day": integer_divide(F.hour("posted_at"), 3),
    }
    is_in_prediction_period = F.col("posted_at") >= timestamp_ntz_literal(start)
    model = Scorecard.fit(
        postings.filter(~is_in_prediction_period), features, "disputed"
    )
    return postings.filter(is_in_prediction_period).select(
        "posting_id", "disputed", model.probability().alias("score")
    )


def segment_accounts(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster accounts by posting count, mean absolute amount and share of credit postings."""
    postings = (
        load_raw_postings(spark, data_dir, "account_id", "amount")
        .filter(all_not_null("account_id", "amount"))
        .distinct()
    )
    activity = postings.groupBy("account_id").agg(
        F.count("*").alias("posting_count"),
        safe_divide(exact_sum(F.abs("amount")), F.count("*")).alias("mean_size"),
        safe_divide(F.count_if(F.col("amount") > 0), F.count("*")).alias(
            "credit_share"
        ),
    )
    return segment(
        activity,
        [F.log("posting_count"), F.log1p("mean_size"), F.col("credit_share")],
        segments,
    )


def association_rules(
    spark: SparkSession,
    data_dir: str,
    min_count: int = 5,
    min_support: float = 0.001,
    min_confidence: float = 0.2,
) -> DataFrame:
    """Mine association rules from sets of tags that frequently co-occur on postings."""
    tagged = (
        load_raw_postings(spark, data_dir, "tag_list")
        .filter(all_not_null("tag_list"))
        .distinct()
    )
    tags = F.array_remove(F.split("tag_list", r"\|"), "")
    rules = mine_association_rules(tagged, tags, min_count, min_support, min_confidence)
    return rules.withColumn("antecedent", F.array_join("antecedent", "|"))
