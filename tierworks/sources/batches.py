"""Exactly-once micro-batch processing of all available streaming input."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame

from tierworks.session import tuned
from tierworks.sources.storage import Storage


def drain(
    stream_df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, str], object]
) -> None:
    """Call ``handler(batch_df, label)`` for all available input, then stop. The next call resumes from the checkpoint.

    After a failure, Spark replays the incomplete batch with the same label, so table writes that use the label
    are idempotent. Labels include the checkpoint ID, so a new checkpoint, whose batch IDs restart at zero, is
    never mistaken for a replay.
    """
    spark = stream_df.sparkSession
    storage = Storage(spark, checkpoint)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        checkpoint_id = json.loads(storage.read_text(f"{checkpoint}/metadata"))["id"]
        handler(batch_df, f"{checkpoint_id[-12:]}-{batch_id}")

    # By default, a file stream launches one task per file in a batch just to look up its size.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    with tuned(spark, listing_conf):
        writer = stream_df.writeStream.foreachBatch(handle_batch).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=checkpoint).awaitTermination()


def is_same_stream(label: str, other_label: str) -> bool:
    """Return whether two batch labels belong to the same checkpoint."""
    return label.rpartition("-")[0] == other_label.rpartition("-")[0]
