"""Exact deduplication against a persistent digest index, using only DataFrame operations."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierworks.llm.corpus import checkpoint_and_cleanup, select_texts
from tierworks.operators.skew import task_count
from tierworks.sources.storage import Storage

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BUCKET_DIR_PREFIX = "buckets-"


class DigestIndex:
    """Index mapping the SHA-256 ``digest`` of every ingested text to ``keep_id``, the id of its canonical document.

    Stored as a Parquet table at ``location``, bucketed and sorted by digest, so a batch can be joined without
    shuffling the index. The number of ``buckets`` is fixed when a location is first used. Concurrent writers are
    not supported.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        storage = Storage(spark, location)
        bucket_dirs = [
            name
            for name in storage.names(location)
            if name.startswith(_BUCKET_DIR_PREFIX)
        ]
        self.buckets = (
            int(bucket_dirs[0].removeprefix(_BUCKET_DIR_PREFIX))
            if bucket_dirs
            else buckets or task_count(spark)
        )
        table_path = storage.qualify(f"{location}/{_BUCKET_DIR_PREFIX}{self.buckets}")
        storage.make_folder(table_path)
        self._spark = spark
        self._name = (
            f"digest_index_{hashlib.sha256(table_path.encode()).hexdigest()[:24]}"
        )
        escaped_path = table_path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._name} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{escaped_path}'"""
        )

    def read(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` is not in the index, using a sort-merge anti-join with one partition per bucket."""
        return df.repartition(self.buckets, "digest").join(
            self.read().hint("merge"), "digest", "anti"
        )

    def admit(self, docs: DataFrame) -> DataFrame:
        """Index a batch's new texts and return ``doc_id``, ``keep_id``, ``kept`` and ``digest`` for each row.

        Texts are compared after ASCII lowercasing, with null treated as empty. A document from an earlier batch takes
        precedence; otherwise the largest id is kept. Repeated rows get the same result. This is idempotent: rerunning
        a batch, for example after a failure, inserts only the missing digests and returns the same result.
        """
        digest = F.unhex(F.sha2(F.translate("text", _UPPER, _UPPER.lower()), 256))
        digests = checkpoint_and_cleanup(
            select_texts(docs).select("doc_id", digest.alias("digest"))
        )
        distinct_digests = checkpoint_and_cleanup(
            digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        )
        self.unseen(distinct_digests).write.insertInto(self._name)

        # Skewed buckets cannot be split, so join the index to distinct digests only, then join the result to all rows.
        canonical_ids = checkpoint_and_cleanup(
            distinct_digests.select("digest").join(self.read().hint("merge"), "digest")
        )
        return digests.join(canonical_ids, "digest").selectExpr(
            "doc_id", "keep_id", "doc_id = keep_id AS kept", "digest"
        )
