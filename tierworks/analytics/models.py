"""Spark ML models for the data science team, trained on aggregates of the full dataset."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierworks.analytics.wide_table import is_active
from tierworks.session import materialize

_OFFER_FEATURES = ("payment_method", "payment_term", "plan")
_DEVICE_FEATURES = ("platform", "manufacturer")
_FEATURES = (*_OFFER_FEATURES, *_DEVICE_FEATURES)
_NUM_HASHED_FEATURES = 1 << 13
_MIN_PROBABILITY = 1e-6


def build_labeled_examples(devices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count records with a non-null status and active records per user and offer, for users with a device.

    Device features come from each user's most frequent (platform, manufacturer) pair. Joining every device
    record instead would weight a subscription by how often its user's devices report.
    """
    offers = (
        subscriptions.dropna(subset="status")
        .groupBy("user_id", *_OFFER_FEATURES)
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_active()).alias("active_records"),
        )
    )
    device_counts = devices.groupBy("user_id", *_DEVICE_FEATURES).count()
    top_devices = device_counts.groupBy("user_id").agg(
        F.max(F.struct("count", *_DEVICE_FEATURES)).alias("kind")
    )
    return offers.join(top_devices.select("user_id", "kind.*").drop("count"), "user_id")


def score_active_probability(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add ``active_probability`` to ``test_df``.

    Feature hashing avoids maintaining a vocabulary and allows unseen categories to be scored.
    """
    label_expr = (
        "stack(2, 1D, active_records, 0D, records - active_records) AS (label, weight)"
    )
    labeled = train_df.selectExpr(*_FEATURES, label_expr).where("weight > 0")
    weighted = materialize(
        labeled.groupBy(*_FEATURES, "label").agg(F.sum("weight").alias("weight"))
    )
    if weighted.isEmpty():
        return test_df.withColumn("active_probability", F.lit(0.5))

    hasher = FeatureHasher(
        inputCols=list(_FEATURES),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.002, standardization=False, maxIter=12
    )
    scored = estimator.fit(hasher.transform(weighted)).transform(
        hasher.transform(test_df)
    )
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return scored.select(*test_df.columns, clipped.alias("active_probability"))


def score_held_out_users(
    devices: DataFrame, subscriptions: DataFrame, is_held_out: Column
) -> DataFrame:
    """Predict each offer's active probability for users matching ``is_held_out``, training on all other users."""
    examples = materialize(build_labeled_examples(devices, subscriptions))
    scored = score_active_probability(
        examples.where(~is_held_out), examples.where(is_held_out)
    )
    return scored.select(
        "user_id", *_OFFER_FEATURES, "records", "active_records", "active_probability"
    )


def segment_users(
    devices: DataFrame, subscriptions: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster all users with k-means on their active share and log-scaled record counts."""
    records = devices.select("user_id", F.lit(None).alias("active")).union(
        subscriptions.select("user_id", is_active())
    )
    users = materialize(
        records.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("active").isNull()).alias("device_rows"),
            F.count("active").alias("subscription_rows"),
            F.coalesce(
                F.try_divide(F.count_if("active"), F.count("active")), F.lit(0.0)
            ).alias("active_share"),
        )
    )
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))
    feature_array = F.array(
        F.log1p("device_rows"), F.log1p("subscription_rows"), "active_share"
    )
    user_features = users.withColumn("features", array_to_vector(feature_array))
    model = KMeans(k=num_segments, seed=seed, predictionCol="segment", maxIter=30).fit(
        user_features
    )
    return model.transform(user_features).drop("features")
