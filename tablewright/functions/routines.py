"""SQL UDFs for use in queries and scripts. Spark inlines them, so they add no call overhead."""

from pyspark.sql import SparkSession

ROUTINES = {
    "net_price": """
        (price DECIMAL(12,2), discount DECIMAL(4,2)) RETURNS DECIMAL(18,4)
        COMMENT 'The price after a discount, exactly; null if either is null.'
        RETURN price * (1 - discount)""",
    "safe_ratio": """
        (dividend DOUBLE, divisor DOUBLE) RETURNS DOUBLE
        COMMENT 'The quotient; null if either side is null or the divisor is 0.'
        RETURN try_divide(dividend, divisor)""",
    "month_slices": """
        (period_start TIMESTAMP_NTZ, period_end TIMESTAMP_NTZ)
        RETURNS TABLE (month_start DATE, slice_start TIMESTAMP_NTZ, slice_end TIMESTAMP_NTZ, slice_micros BIGINT)
        COMMENT 'A period, end excluded, cut at month boundaries; no rows if it is empty or has no end.'
        RETURN
            SELECT add_months(trunc(CAST(period_start AS DATE), 'month'), months_on) AS month_start,
                   greatest(period_start, CAST(month_start AS TIMESTAMP_NTZ)) AS slice_start,
                   least(period_end, CAST(add_months(month_start, 1) AS TIMESTAMP_NTZ)) AS slice_end,
                   CAST(CAST(slice_end - slice_start AS DECIMAL(18,6)) * 1000000 AS BIGINT)
            FROM explode(
                CASE WHEN period_end > period_start THEN sequence(
                    0,
                    12 * (year(period_end - INTERVAL 1 MICROSECOND) - year(period_start))
                        + month(period_end - INTERVAL 1 MICROSECOND) - month(period_start)
                ) END
            ) AS months(months_on)""",
}


def register_routines(spark: SparkSession, *names: str) -> None:
    """Register the named SQL UDFs (all by default) as temporary functions. This is idempotent."""
    for name in names or ROUTINES:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name} {ROUTINES[name]}")
