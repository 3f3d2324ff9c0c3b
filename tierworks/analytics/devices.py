"""Reports on devices and their associated user accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierworks.functions.dates import record_day
from tierworks.layers.gold import count_devices_by_user
from tierworks.operators.components import connected_components
from tierworks.operators.joins import lookup_join, null_safe_join, with_group_totals
from tierworks.operators.ranking import ranked_count_histogram, filter_top_ranks
from tierworks.schemas import PLACEHOLDER_SERIALS

_DAYS_PER_WEEK = 7


def get_top_users_by_platform(devices_df: DataFrame, max_rank: int = 10) -> DataFrame:
    """Return the users with the most device records per platform, up to ``max_rank`` and including ties."""
    counts_df = devices_df.groupBy("platform", "user_id").agg(
        F.count("*").alias("device_count")
    )
    return filter_top_ranks(counts_df, "device_count", ["platform"], max_rank)


def compute_device_count_distribution(devices_df: DataFrame) -> DataFrame:
    """For each device count, return the user count, rank, and share of users and records at or above that count."""
    histogram_df = ranked_count_histogram(
        count_devices_by_user(devices_df), "device_count"
    ).withColumnRenamed("members", "users")
    cumulative_window = Window.orderBy(F.desc("device_count"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    user_count = F.sum("users")
    record_count = F.sum(F.col("users") * F.col("device_count"))
    return histogram_df.withColumns(
        {
            "top_user_share": user_count.over(cumulative_window)
            / user_count.over(total_window),
            "top_record_share": record_count.over(cumulative_window)
            / record_count.over(total_window),
        }
    )


def compute_rank_changes(
    old_ranking_df: DataFrame, new_ranking_df: DataFrame
) -> DataFrame:
    """Return each user in ``new_ranking_df`` with their previous device count, previous rank and rank gain."""
    previous_df = old_ranking_df.select("user_id", "device_count", "rank").toDF(
        "user_id", "old_device_count", "old_rank"
    )
    rank_gain = (F.col("old_rank") - F.col("rank")).alias("rank_gain")
    joined_df = null_safe_join(new_ranking_df, previous_df, ["user_id"], "left")
    return joined_df.select(
        "user_id", "old_device_count", "old_rank", "device_count", "rank", rank_gain
    )


def compute_daily_activity(devices_df: DataFrame) -> DataFrame:
    """Return exact counts of records, users, new users and rolling 7-day users for each day with records.

    A visit counts its user as active until their next visit, for at most seven days. A user's spans never
    overlap, so the rolling distinct count reduces to a sum. The window runs over one row per user per day.
    """
    visits_df = (
        devices_df.groupBy("user_id", record_day().alias("visited"))
        .count()
        .dropna(subset="visited")
    )
    user_window = Window.partitionBy("user_id").orderBy("visited")
    has_user_id = F.col("user_id").isNotNull()
    spans_df = (
        visits_df.withColumns(
            {
                "span": F.least(
                    F.datediff(F.lead("visited").over(user_window), "visited"),
                    F.lit(_DAYS_PER_WEEK),
                ),
                "first": F.lag("visited").over(user_window).isNull(),
            }
        )
        .groupBy("visited", "span")
        .agg(
            F.sum("count").alias("records"),
            F.count_if(has_user_id).alias("users"),
            F.count_if(has_user_id & F.col("first")).alias("new_users"),
        )
    )
    exploded_df = spans_df.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    )
    daily_metrics = ("records", "users", "new_users")
    daily_aggs = (
        F.sum(F.when(F.col("later") == 0, F.col(name))).alias(name)
        for name in daily_metrics
    )
    grouped_by_day = exploded_df.groupBy(
        F.date_add("visited", "later").alias("dt_current")
    )
    return grouped_by_day.agg(*daily_aggs, F.sum("users").alias("users_7d")).dropna(
        subset="records"
    )


def find_linked_accounts(devices_df: DataFrame) -> DataFrame:
    """Group users into connected components by shared serial number, using the minimum user ID as the group ID.

    Each user of a shared serial gets an edge only to that serial's minimum user ID, which connects them all
    without generating every pair of users.
    """
    owned_devices_df = devices_df.dropna(subset="user_id")
    serial_users_df = owned_devices_df.where(
        ~F.col("serial_number").isin(*PLACEHOLDER_SERIALS)
    ).select("serial_number", "user_id")
    user_id_bounds_df = serial_users_df.groupBy("serial_number").agg(
        F.min("user_id").alias("smallest"), F.max("user_id").alias("largest")
    )
    shared_serials_df = user_id_bounds_df.where("smallest < largest").drop("largest")
    components_df = connected_components(
        lookup_join(serial_users_df, shared_serials_df, "serial_number").select(
            "user_id", "smallest"
        )
    )

    users_df = count_devices_by_user(owned_devices_df).join(
        components_df.toDF("user_id", "root"), "user_id", "left"
    )
    with_totals_df = with_group_totals(
        users_df.withColumn("group_id", F.coalesce("root", "user_id")),
        ["group_id"],
        "user_id",
        group_users=(F.sum, F.lit(1)),
        group_device_rows=(F.sum, "device_count"),
    )
    return with_totals_df.select(
        "user_id", "group_id", "group_users", "group_device_rows"
    )
