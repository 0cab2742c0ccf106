"""Test model accuracy on holdout data and check for data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tablewright.models.forecast import forecast_weekly
from tablewright.plans.predictions import (
    forecast_daily_postings,
    score_disputes,
    segment_accounts,
)
from tests.awkward_ledger import write_ledger
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    create_df,
    query_duckdb,
    collect_tuples,
)

PREDICTION_START = datetime(2024, 3, 1)


def fetch_postings(data_dir: str) -> list[dict]:
    return (
        connect_duckdb(data_dir)
        .sql("SELECT * FROM postings")
        .to_arrow_table()
        .to_pylist()
    )


def is_in_prediction_period(posting: dict) -> bool:
    return posting["posted_at"] is not None and posting["posted_at"] >= PREDICTION_START


def test_forecast_outperforms_mean_baseline(spark, large_dir):
    daily_pdf = forecast_daily_postings(spark, large_dir).toPandas()
    assert (daily_pdf.forecast - daily_pdf.actual).abs().sum() <= 0.4 * (
        daily_pdf.history_mean - daily_pdf.actual
    ).abs().sum()


def test_forecast_reports_actual_counts_and_historical_means(spark, any_dir):
    expected_sql = """
        WITH days AS (SELECT DISTINCT posting_id, channel, posted_at::DATE AS posting_day FROM postings),
        means AS (
            SELECT channel, count(*) / (DATE '2024-03-01' - (SELECT min(posting_day) FROM days)) AS mean
            FROM days WHERE posting_day < DATE '2024-03-01' GROUP BY channel
        )
        SELECT m.channel, wanted, count(posting_id), mean
        FROM (SELECT *, DATE '2024-03-01' + unnest(range(14))::INT AS wanted FROM means) m
        LEFT JOIN days d ON d.channel IS NOT DISTINCT FROM m.channel AND posting_day = wanted
        GROUP BY ALL"""
    actual = collect_tuples(forecast_daily_postings(spark, any_dir))
    assert_rows_equal([row[:4] for row in actual], query_duckdb(any_dir, expected_sql))
    assert all(0 <= row[4] < float("inf") for row in actual)


def test_forecast_recovers_trend_with_weekly_seasonality(spark):
    ground_truth = {
        date(2024, 1, 1) + timedelta(day): (100 + day) * (0.4 if day % 7 > 4 else 1.2)
        for day in range(150)
    }
    rows = [
        (day, value if day < date(2024, 5, 15) else None)
        for day, value in ground_truth.items()
    ]
    forecast_df = forecast_weekly(
        create_df(spark, rows, "day date, value double"), [], "day", "value"
    )
    for day, forecast in collect_tuples(
        forecast_df.where("value IS NULL").select("day", "forecast")
    ):
        assert forecast == pytest.approx(ground_truth[day], rel=0.01)


def test_holdout_postings_and_labels_do_not_leak_into_predictions(
    spark, tiny_dir, tmp_path
):
    postings = fetch_postings(tiny_dir)
    relabeled_rows = [
        (
            {**row, "disputed": not row["disputed"]}
            if is_in_prediction_period(row)
            else row
        )
        for row in postings
    ]
    extra_rows = [
        {**row, "posting_id": -row["posting_id"]}
        for row in postings
        if is_in_prediction_period(row)
    ]
    modified_dir = write_ledger(tmp_path, {"postings": relabeled_rows + extra_rows})

    assert_rows_equal(
        *(
            forecast_daily_postings(spark, data_dir).drop("actual")
            for data_dir in (tiny_dir, modified_dir)
        )
    )
    before, after = (
        dict(collect_tuples(score_disputes(spark, data_dir).drop("disputed")))
        for data_dir in (tiny_dir, modified_dir)
    )
    assert {posting_id: after[posting_id] for posting_id in before} == pytest.approx(
        before, rel=1e-4
    )


def test_dispute_scores_meet_auc_threshold_and_are_calibrated(spark, large_dir):
    labeled_pdf = score_disputes(spark, large_dir).dropna().toPandas()
    num_disputed = labeled_pdf.disputed.sum()
    num_undisputed = (~labeled_pdf.disputed).sum()
    u_statistic = (
        labeled_pdf.score.rank()[labeled_pdf.disputed].sum()
        - num_disputed * (num_disputed + 1) / 2
    )
    assert u_statistic / (num_disputed * num_undisputed) >= 0.75
    assert labeled_pdf.score.mean() == pytest.approx(
        labeled_pdf.disputed.mean(), rel=0.15
    )


def test_every_new_posting_has_valid_probability(spark, any_dir):
    actual = collect_tuples(score_disputes(spark, any_dir))
    expected_sql = "SELECT DISTINCT posting_id, disputed FROM postings WHERE posted_at >= '2024-03-01'"
    assert_rows_equal([row[:2] for row in actual], query_duckdb(any_dir, expected_sql))
    assert all(0 <= score <= 1 for *_, score in actual)


@pytest.mark.parametrize("folder", ["tiny_dir", "sample_dir", "large_dir"])
def test_segments_form_compact_non_empty_clusters(spark, request, folder):
    accounts_pdf = segment_accounts(spark, request.getfixturevalue(folder)).toPandas()
    features = np.column_stack(
        [
            np.log(accounts_pdf.posting_count),
            np.log1p(accounts_pdf.mean_size),
            accounts_pdf.credit_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = accounts_pdf.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(features)), segments].sum()
        <= 0.5 * (features**2).sum()
    )


def test_every_account_has_features_and_segment(spark, any_dir):
    expected_sql = """
        SELECT account_id, count(*), avg(abs(amount)), avg((amount > 0)::INT)
        FROM (SELECT DISTINCT * FROM postings) WHERE account_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1"""
    actual = collect_tuples(segment_accounts(spark, any_dir))
    assert_rows_equal([row[:4] for row in actual], query_duckdb(any_dir, expected_sql))
    assert {row[4] for row in actual} <= set(range(5))


def test_identical_accounts_share_a_segment(spark, tmp_path):
    postings = [
        {
            "posting_id": key,
            "account_id": key,
            "amount": 5,
            "received_at": PREDICTION_START,
        }
        for key in range(7)
    ]
    segments_df = segment_accounts(
        spark, write_ledger(tmp_path, {"postings": postings})
    ).select("segment")
    assert len(set(collect_tuples(segments_df))) == 1
