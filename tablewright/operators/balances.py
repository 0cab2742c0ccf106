"""Running and trailing totals, daily and monthly balances, and FIFO settlement."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import column, all_not_null, alias_columns
from tablewright.functions.dates import (
    to_day,
    interval_literal,
    start_of_month,
    period_number,
)
from tablewright.functions.numbers import (
    add_present,
    exact_sum,
    zero_if_null,
    widen_decimal,
)
from tablewright.operators.ordered import (
    SLICE,
    SlicedWindow,
    lead_value,
    last_non_null,
    lag_value,
    running_count,
    running_max,
    running_sum,
)
from tablewright.workspace import materialize

_ENTERS, _LEAVES, _READS = range(3)


def running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], amount_col: str
) -> DataFrame:
    """Add ``entry_no``, ``running_total`` (starting from 0) and ``previous_amount`` within each group.

    ``order_by`` must uniquely identify distinct rows; duplicates count once.
    """
    window = SlicedWindow.fit(df, by, order_by)
    totals = window.scan(
        window.distinct(df),
        entry_no=running_count(),
        running_total=running_sum(widen_decimal(zero_if_null(amount_col))),
        previous_amount=lag_value(amount_col),
    )
    return totals.drop(SLICE)


def trailing_totals(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    id_col: str,
    amount_col: str,
    duration: timedelta,
) -> DataFrame:
    """Add ``trailing_count``, ``trailing_total`` and ``trailing_max`` over each row's trailing window.

    For a row at time ``t``, the window covers the group's rows in ``(t - duration, t]``. Rows are deduplicated
    by ``id_col``, and rows with a null timestamp are dropped.

    A sliding ``RANGE`` frame is recomputed for every row, which is quadratic for dense groups. Instead, time is
    bucketed into blocks of ``duration``. A row's window contains the amounts that entered it since the start of
    the block and those that expire before the block ends, so one forward and one backward running total suffice.
    """
    event_type = F.col("_role")
    event_time = F.when(
        event_type == _LEAVES, column(time_col) + interval_literal(duration)
    ).otherwise(column(time_col))
    events = (
        df.filter(all_not_null(time_col))
        .withColumn("_block", period_number(time_col, duration))
        .withColumn("_role", F.explode(F.lit([_ENTERS, _LEAVES, _READS])))
        .withColumns(
            {
                "_at": event_time,
                "_block": F.col("_block") + (event_type == _LEAVES).cast("int"),
            }
        )
    )
    entering_amount, expiring_amount = (
        F.when(event_type == target_type, column(amount_col))
        for target_type in (_ENTERS, _LEAVES)
    )
    window = SlicedWindow.fit(events, [*by, "_block"], ["_at", "_role", id_col])
    scanned = window.scan(
        window.distinct(events),
        _new_count=running_count(event_type == _ENTERS),
        _new_total=running_sum(widen_decimal(entering_amount)),
        _new_max=running_max(entering_amount),
        _old_count=running_count(event_type == _LEAVES).backward(),
        _old_total=running_sum(widen_decimal(expiring_amount)).backward(),
        _old_max=running_max(expiring_amount).backward(),
    )
    totals = {
        "trailing_count": F.col("_new_count") + F.col("_old_count"),
        "trailing_total": add_present(F.col("_new_total"), F.col("_old_total")),
        "trailing_max": F.greatest("_new_max", "_old_max"),
    }
    return scanned.filter(event_type == _READS).select(
        *df.columns, *alias_columns(totals)
    )


def daily_balances(
    df: DataFrame, by: Sequence[str], time_col: str, amount_col: str
) -> DataFrame:
    """Return ``entry_count``, ``day_total`` and ``balance`` per group and ``calendar_day``.

    Gaps between a group's first and last entry are filled. Entries are pre-aggregated by day, so each window
    partition is bounded in size by its date range.
    """
    daily_totals = (
        df.filter(all_not_null(time_col))
        .groupBy(*by, to_day(time_col).alias("day"))
        .agg(
            F.count("*").alias("entries"),
            zero_if_null(exact_sum(amount_col)).alias("total"),
        )
    )
    window = Window.partitionBy(*by).orderBy("day")
    gap_days = zero_if_null(F.datediff(F.lead("day").over(window), "day") - 1)
    has_entries = F.col("offset") == 0
    return (
        daily_totals.withColumns(
            {"balance": F.sum("total").over(window), "idle_after": gap_days}
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "idle_after")))
        .select(
            *by,
            F.date_add("day", F.col("offset")).alias("calendar_day"),
            F.when(has_entries, F.col("entries")).otherwise(0).alias("entry_count"),
            F.when(has_entries, F.col("total")).otherwise(0).alias("day_total"),
            "balance",
        )
    )


def monthly_balances(
    df: DataFrame, months: DataFrame, by: Sequence[str], time_col: str, amount_col: str
) -> DataFrame:
    """Return turnover and balances per key and ``month_start`` in ``months``, which must cover each key's entries.

    The average end-of-day balance is computed by weighting each entry by the days remaining in its month, which
    avoids generating a row per day.
    """
    amount, day = column(amount_col), to_day(time_col)
    turnover = df.groupBy(*by, start_of_month(time_col).alias("month_start")).agg(
        F.count("*").alias("entry_count"),
        exact_sum(F.when(amount > 0, amount)).alias("credits"),
        exact_sum(F.when(amount < 0, -amount)).alias("debits"),
        exact_sum(amount * (F.datediff(F.last_day(day), day) + 1).cast("byte")).alias(
            "amount_days"
        ),
    )
    prior_months_window = (
        Window.partitionBy(*by)
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    net_change = F.col("credits") - F.col("debits")
    opening_balance = F.col("opening")
    average_balance = opening_balance.cast("decimal(32,2)") + F.col(
        "amount_days"
    ) / F.day(F.last_day("month_start"))
    return (
        months.join(turnover, [*by, "month_start"], "left")
        .withColumns(
            {
                name: zero_if_null(name)
                for name in ("entry_count", "credits", "debits", "amount_days")
            }
        )
        .withColumn(
            "opening", zero_if_null(F.sum(net_change).over(prior_months_window))
        )
        .select(
            *by,
            "month_start",
            "opening",
            "entry_count",
            "credits",
            "debits",
            (opening_balance + net_change).alias("closing"),
            average_balance.cast("decimal(38,2)").alias("average_balance"),
        )
    )


def settle_fifo(
    df: DataFrame, by: Sequence[str], time_col: str, id_col: str, amount_col: str
) -> DataFrame:
    """Settle each group's debits against its credits in FIFO order. Rows are deduplicated by ``id_col``.

    Returns ``credit_id``, ``debit_id`` and the amount ``allocated``. For unsettled amounts, one ID is null.

    The cumulative sums of credits and debits define interval boundaries on a shared axis. Each pair of adjacent
    boundaries delimits exactly one allocation, so sorting them avoids a many-to-many join of credits and debits.
    """
    amount = column(amount_col)
    is_credit = amount > 0
    time_window = SlicedWindow.fit(df, by, [time_col, id_col])
    cumulative_totals = time_window.scan(
        time_window.distinct(df.filter(amount != 0)),
        _credited=running_sum(widen_decimal(F.when(is_credit, amount))),
        _debited=running_sum(widen_decimal(F.when(~is_credit, -amount))),
    )
    boundaries = cumulative_totals.select(
        *by,
        F.when(is_credit, F.col("_credited"))
        .otherwise(F.col("_debited"))
        .alias("_end"),
        F.when(is_credit, column(id_col)).alias("_credit"),
        F.when(~is_credit, column(id_col)).alias("_debit"),
    )

    # In descending boundary order, the last non-null credit and debit IDs are the ones covering the next interval.
    descending_window = SlicedWindow(by, [-F.col("_end"), "_credit"])
    if time_window.is_cut:
        boundaries = materialize(boundaries)
        descending_window = SlicedWindow.fit(
            boundaries, descending_window.by, descending_window.order
        )
    intervals = descending_window.scan(
        boundaries,
        credit_id=last_non_null("_credit"),
        debit_id=last_non_null("_debit"),
        _start=lead_value("_end"),
    )
    allocated = (F.col("_end") - zero_if_null("_start")).cast(
        df.schema[amount_col].dataType
    )
    return intervals.select(
        *by, "credit_id", "debit_id", allocated.alias("allocated")
    ).filter(F.col("allocated") > 0)
