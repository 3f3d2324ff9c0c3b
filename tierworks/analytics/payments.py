"""Payment method reports for the partnerships team. Each subscription record counts as one purchase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierworks.functions.dates import record_day


def get_top_methods(partnerships: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most used payment methods, ranked from 1. Ties are broken by name, with nulls last."""
    sort_cols = [F.desc("purchases_per_user_id"), F.asc_nulls_last("payment_method")]
    position = F.row_number().over(Window.orderBy(*sort_cols)).alias("position")
    return (
        partnerships.orderBy(*sort_cols)
        .limit(limit)
        .select(position, "payment_method", "purchases_per_user_id")
    )


def compute_monthly_trend(subscriptions: DataFrame) -> DataFrame:
    """Compute monthly purchases, share, rank and month-over-month change for each payment method."""
    counts = (
        subscriptions.groupBy(
            F.trunc(record_day(), "month").alias("month_start"), "payment_method"
        )
        .agg(F.count("*").alias("purchases"))
        .dropna(subset="month_start")
    )
    month_window = Window.partitionBy("month_start")
    method_window = Window.partitionBy("payment_method").orderBy("month_start")
    is_consecutive_month = F.add_months(
        F.lag("month_start").over(method_window), 1
    ) == F.col("month_start")
    previous_purchases = F.when(
        is_consecutive_month, F.lag("purchases").over(method_window)
    ).otherwise(0)
    return counts.withColumns(
        {
            "share": F.col("purchases") / F.sum("purchases").over(month_window),
            "rank": F.rank().over(month_window.orderBy(F.desc("purchases"))),
            "purchases_change": F.col("purchases") - previous_purchases,
        }
    )


def compute_purchases_per_user(subscriptions: DataFrame) -> DataFrame:
    """Compute user counts, purchase statistics and repeat user counts for each payment method."""
    per_user = (
        subscriptions.dropna(subset="user_id")
        .groupBy("payment_method", "user_id")
        .count()
    )
    return per_user.groupBy("payment_method").agg(
        F.sum("count").alias("purchases"),
        F.count("*").alias("users"),
        (F.sum("count") / F.count("*")).alias("purchases_per_user"),
        F.count_if(F.col("count") > 1).alias("repeat_users"),
        F.max("count").alias("max_purchases"),
    )
