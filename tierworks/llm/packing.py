"""Packing document chunks into training sequences with shortest-pack-first histogram packing.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Packs are planned on the length
histogram, whose size depends on the capacity and not on the corpus. Each chunk is then assigned a slot by its rank
among chunks of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tierworks.llm.corpus import checkpoint_and_cleanup
from tierworks.llm.prefix_sums import with_exclusive_prefix_sum
from tierworks.llm.tokenizing import TOKEN_DTYPE
from tierworks.operators.frames import create_local_df


class PackingPattern(NamedTuple):
    """A combination of chunk ``lengths``, totalling ``used`` tokens, that is shared by ``packs`` sequences."""

    used: int
    lengths: tuple[int, ...]
    packs: int


class _SlotRange(NamedTuple):
    """Slots for the chunks of one length ranked in [``first_rank``, ``end_rank``), ``repeats`` per sequence."""

    length: int
    first_rank: int
    end_rank: int
    repeats: int
    first_sequence: int
    first_offset: int


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` (zero-based) and ``offset`` (within the sequence, without gaps) to each chunk.

    A chunk has ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Other columns are passed through, but
    existing ``sequence_id`` and ``offset`` columns are overwritten. Duplicate chunks each get a slot. The layout is
    deterministic.
    """
    wrapped = checkpoint_and_cleanup(
        chunks.select(F.col("length").cast("long"), F.struct("*").alias("piece"))
    )
    histogram = dict(wrapped.groupBy("length").count().take(capacity + 1))
    if not all(length and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    # Safe to broadcast: each length adds at most two patterns, each with under sqrt(2 * capacity) distinct lengths.
    schema = StructType([StructField(name, LongType()) for name in _SlotRange._fields])
    slots = F.broadcast(
        create_local_df(
            chunks.sparkSession,
            list(_iter_slot_ranges(plan_patterns(histogram, capacity))),
            schema,
        )
    )

    with_ones = wrapped.withColumn("one", F.lit(1).cast("long"))
    ranked = with_exclusive_prefix_sum(
        with_ones, "one", ["length"], F.xxhash64("piece.doc_id", "piece.start")
    )
    assigned = ranked.join(slots, "length").where(
        "first_rank <= before AND before < end_rank"
    )
    sequence_id = F.expr("first_sequence + (before - first_rank) DIV repeats")
    offset = F.expr("first_offset + (before - first_rank) % repeats * length")
    chunk = (
        F.col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned.select(chunk.alias("piece")).select("piece.*")


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build packing patterns by assigning chunks, longest first, to the packs with the fewest tokens.

    When no pack has room, just enough empty packs are added for the remaining chunks of that length.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if not patterns or patterns[0].used + length > capacity:
                heapq.heappush(
                    patterns,
                    PackingPattern(0, (), -(-remaining // (capacity // length))),
                )
            shortest = heapq.heappop(patterns)
            num_assigned = min(shortest.packs, remaining)
            heapq.heappush(
                patterns,
                PackingPattern(
                    shortest.used + length, (*shortest.lengths, length), num_assigned
                ),
            )
            if num_assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - num_assigned)
                )
            remaining -= num_assigned
    return sorted(patterns, reverse=True)


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Concatenate the token ``ids`` of packed chunks into one row per ``sequence_id``.

    Each row also has ``tokens`` (the count before padding) and the ``doc_ids`` and ``offsets`` of its chunks, for
    attention masks. A sequence is padded to ``capacity`` unless its length is a power of two, which already batches
    well.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("tokens"),
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * TOKEN_DTYPE.itemsize,
        F.lit(np.array([pad_id], TOKEN_DTYPE).tobytes()),
    )
    ids = F.when(F.bit_count("tokens") == 1, concatenated).otherwise(padded)
    return sequences.withColumn("ids", ids).selectExpr(
        "sequence_id",
        "ids",
        "tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _iter_slot_ranges(patterns: list[PackingPattern]) -> Iterator[_SlotRange]:
    ranks, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in Counter(pattern.lengths).items():
            end_rank = ranks[length] + repeats * pattern.packs
            yield _SlotRange(
                length, ranks[length], end_rank, repeats, sequence_id, offset
            )
            ranks[length], offset = end_rank, offset + repeats * length
        sequence_id += pattern.packs
