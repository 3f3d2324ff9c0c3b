"""Mixing sources to target weights by systematic sampling, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierworks.llm.corpus import WORD_PATTERN, join_by_doc_id, checkpoint_and_cleanup
from tierworks.llm.prefix_sums import with_exclusive_prefix_sum
from tierworks.operators.joins import null_safe_join
from tierworks.operators.ranking import number_rows

# Decimal sums are exact, so adjacent intervals share the same boundary regardless of summation order.
_COPIES_TYPE = "decimal(30, 12)"


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, cycling ``weights`` over the sources in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    numbered = number_rows(sources, ["unnamed", "source"], "place", after=-1)
    weight = F.get(F.lit(list(weights)), (F.col("place") % len(weights)).cast("int"))
    return numbered.select("source", weight.alias("weight"))


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``.

    Sizes are in words. The budget, ``fraction`` of all words, is split across sources by ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_repeats`` times the source size, and the excess is redistributed to the
    other sources by weight.

    A document's expected copy count is target / source_size. Within a source, these counts form consecutive intervals,
    shifted by one random offset, and a document gets a copy for each integer in its interval. Documents are ordered by
    size, so the sampled word count differs from the target by less than the source's longest document. The result is
    deterministic for a given ``seed``.

    Null is treated as a regular source. A source with no weight or no words gets no copies. Duplicate rows of a
    document collapse to one row; they all count in ``source_size`` and ``taken``, and each is sampled ``copies`` times.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = checkpoint_and_cleanup(
        docs.where("doc_id IS NOT NULL")
        .groupBy("doc_id", "source", size.alias("size"))
        .count()
    )
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    weighted = null_safe_join(source_sizes, source_weights, ["source"], "left")
    targets = _with_target_sizes(
        checkpoint_and_cleanup(weighted.fillna(0, "weight")), fraction, max_repeats
    )

    rates = targets.withColumns(
        {
            "expected": F.coalesce(
                F.try_divide("target", "source_size"), F.lit(0)
            ).cast(_COPIES_TYPE),
            "shift": (
                F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 32)) / (1 << 32)
            ).cast(_COPIES_TYPE),
        }
    )
    doc_rates = checkpoint_and_cleanup(null_safe_join(doc_sizes, rates, ["source"]))
    cumulative = with_exclusive_prefix_sum(
        doc_rates,
        "expected",
        ["source"],
        F.xxhash64(F.lit(seed), "doc_id"),
        order_by=["size"],
    )
    copies = F.expr("floor(shift + before + expected) - floor(shift + before)").cast(
        "int"
    )
    allocation = cumulative.withColumns(
        {"copies": copies, "taken": copies * F.col("size") * F.col("count")}
    )
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def replicate_documents(docs: DataFrame, allocation: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, as many times as ``allocate_copies`` specified."""
    sampled = join_by_doc_id(
        docs, allocation.select("doc_id", "copies").where("copies > 0")
    )
    return sampled.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc.*"
    )


def _with_target_sizes(
    sources: DataFrame, fraction: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no further source reaches its cap."""
    cap = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        remaining_budget = F.sum("source_size") * fraction - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(F.col("weight") * level, cap))
        level = next_level
