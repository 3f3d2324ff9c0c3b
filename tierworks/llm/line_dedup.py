"""Fuzzy line deduplication with MinHash LSH over character shingles, using only DataFrame operations.

Signatures use one hash per shingle: the hash selects a bin, and each bin keeps its minimum. A short line would leave
bins empty, so it is hashed in several rounds, where later rounds only fill empty bins. This is the MinHash variant from
Dahlgaard et al., "Fast Similarity Sketching" (2017).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierworks.llm.corpus import (
    WORD_PATTERN,
    join_by_doc_id,
    checkpoint_and_cleanup,
    select_texts,
)
from tierworks.llm.linking import SketchFilter, bucket_components
from tierworks.operators.skew import (
    target_split_count,
    max_rows_per_split,
    sampling_fraction,
)
from tierworks.session import tuned

_MIN_HASHES_PER_BIN = 3
_SHINGLES_PER_ROW = 24
_PARITY_WORDS = 32
_BANDS_PER_BLOCK = 1 << 16
_BLOCKS_PER_TASK = 4
_BYTES_PER_SAMPLE = 256
# Enough bits for any index into an array of longs, which Spark limits to 2 GB.
_INDEX_BITS = 28
# More bands per group shrink the aggregation's hash table, but each shingle is checked against more min aggregates.
_BANDS_PER_GROUP = 3
# That aggregation processes every shingle, so its fast hash map should hold all of a task's groups, and its generated
# update code should stay in one method.
_SIGNATURE_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": 19,
    "spark.sql.codegen.aggregate.splitAggregateFunc.enabled": "false",
    # The fast hash map gets a single memory page regardless of its capacity, so tasks must be small.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "6m",
}
# Hashes do not benefit from dictionary encoding or histograms, and Parquet's legacy list format avoids wrapping each
# element in a group.
_HASH_WRITE_CONF = {
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
    "spark.sql.parquet.writeLegacyFormat": "true",
}
# Most steps write small files. Pack more of them into each task so that task overhead does not dominate.
_CHECKPOINT_READ_CONF = {"spark.sql.files.openCostInBytes": "512k"}


@dataclass(frozen=True)
class LineSimilarity:
    """MinHash LSH settings for detecting near-duplicate lines.

    Lines match if their sets of ``shingle``-character shingles have a Jaccard similarity of at least ``percent``.
    A pair becomes a candidate if all ``band_rows`` MinHash values agree in at least one of the ``bands``. With the
    defaults, recall is about 98% at the threshold and close to 100% above it.
    """

    shingle: int = 7
    percent: int = 75
    bands: int = 12
    band_rows: int = 4


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first of each connected component by ``doc_id`` and position.

    For each row, returns the ``doc`` struct with the remaining text, ``n_lines`` and ``n_removed``.

    Lines are split on line feeds, then lowercased and trimmed of spaces for comparison. Lines shorter than a shingle
    match only exact duplicates. Blank lines are always kept and are not counted. Text with no lines removed, including
    null text, is returned unchanged. Repeated rows of a document all get the same result.
    """
    with tuned(docs.sparkSession, _CHECKPOINT_READ_CONF | _HASH_WRITE_CONF):
        keep_positions = checkpoint_and_cleanup(
            _positions_to_keep(*_line_components(select_texts(docs), similarity))
        )
    return _filter_lines_by_position(docs, keep_positions)


def _line_components(
    texts: DataFrame, similarity: LineSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct lines and the connected components of their near-duplicates."""
    lines = _lines_with_candidates(texts, similarity)
    members = checkpoint_and_cleanup(
        lines.selectExpr("explode(buckets) AS bucket", "node", "-copies AS priority")
    )
    candidates = (
        lines.where("node IS NOT NULL").select("node", "line").repartition("node")
    )
    sets = checkpoint_and_cleanup(_shingle_sets(candidates, similarity.shingle))
    prefilter = SketchFilter(
        _parity_sketches, _passes_bitmap_filter(similarity.percent)
    )
    return lines, bucket_components(
        members,
        F.lit(True),
        sets,
        _meets_jaccard_threshold(similarity.percent),
        prefilter,
    )


def _lines_with_candidates(
    texts: DataFrame, similarity: LineSimilarity, colliding_digests: Sequence[int] = ()
) -> DataFrame:
    """Return one checkpointed row per distinct line, with the ``doc_id`` and ``position`` of its first occurrence.

    ``node``, ``buckets``, ``copies`` and ``line`` are populated only for lines that share an LSH bucket. This runs as a
    single query, so line text is reused from the deduplication shuffle and signatures are never materialized.

    Digest collisions are detected by checksum. If any occur, the step is rerun with those lines rehashed.
    """
    spark = texts.sparkSession
    band_count, hot_buckets = _estimate_bands(texts, similarity)
    num_blocks = max(
        target_split_count(spark), math.ceil(band_count / _BANDS_PER_BLOCK)
    )
    num_tasks = max(target_split_count(spark), num_blocks // _BLOCKS_PER_TASK)
    block_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_tasks,
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": num_blocks + 1,
    }

    distinct_lines = _distinct_lines(texts, colliding_digests)
    members = _find_band_collisions(
        _explode_bands(_compute_band_groups(distinct_lines, similarity)),
        num_blocks,
        hot_buckets,
    )
    shared_buckets = (
        members.repartition("digest")
        .groupBy("digest")
        .agg(F.collect_list("bucket").alias("buckets"))
    )
    candidate_columns = {
        "node": "monotonically_increasing_id()",
        "copies": "copies",
        "line": "line",
    }
    candidate_exprs = (
        f"nvl2(buckets, {value}, NULL) AS {name}"
        for name, value in candidate_columns.items()
    )
    with tuned(spark, _SIGNATURE_CONF | block_conf):
        joined_df = distinct_lines.join(shared_buckets, "digest", "left")
        lines = checkpoint_and_cleanup(
            joined_df.selectExpr(
                "doc_id", "position", "clash", "buckets", *candidate_exprs
            )
        )

    new_collisions = [
        row.clash for row in lines.select("clash").where("clash IS NOT NULL").collect()
    ]
    return (
        _lines_with_candidates(texts, similarity, [*colliding_digests, *new_collisions])
        if new_collisions
        else lines
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    return lines.where(_has_words(F.col("line")))


def _has_words(line: Column) -> Column:
    """Check whether a line is non-blank. Testing the first character avoids decoding most lines for the regex."""
    return (F.ascii(line) > ord(" ")) | line.rlike(WORD_PATTERN)


def _distinct_lines(
    texts: DataFrame, colliding_digests: Sequence[int] = ()
) -> DataFrame:
    """Deduplicate normalized lines by ``digest``, keeping the first ``doc_id`` and ``position`` and counting ``copies``.

    ``clash`` is set to the digest if its lines have different checksums. Lines with one of the ``colliding_digests``
    are rehashed with their checksum to separate them.
    """
    digest = F.col("digest")
    checksum = F.col("checksum")
    normalized_df = _explode_lines(texts).withColumn("line", F.lower(F.trim("line")))
    hashed_df = normalized_df.withColumns(
        {"digest": F.xxhash64("line"), "checksum": F.crc32("line")}
    )
    reseeded_digest = F.xxhash64(F.lit(len(colliding_digests)), checksum, "line")
    rehashed_df = hashed_df.withColumn(
        "digest",
        F.when(digest.isin(*colliding_digests), reseeded_digest).otherwise(digest),
    )
    deduped_df = rehashed_df.groupBy("digest").agg(
        F.min(F.struct("doc_id", "position")).alias("first"),
        F.first("line").alias("line"),
        F.count("*").alias("copies"),
        F.when(F.min(checksum) != F.max(checksum), digest).alias("clash"),
    )
    # This filter is always true. Referencing every column prevents column pruning, so all consumers reuse one shuffle.
    unpruned_df = deduped_df.where(
        "copies > 0 OR first IS NULL OR line IS NULL OR clash IS NULL"
    )
    return unpruned_df.select("digest", "line", "first.*", "copies", "clash")


def _with_utf16_units(lines: DataFrame) -> DataFrame:
    """Add ``units``, the ``line`` encoded as UTF-16, so shingles can be sliced by offset without scanning the line."""
    return lines.withColumn("units", F.encode("line", "UTF-16LE"))


def _explode_shingle_offsets(
    lines: DataFrame, shingle_size: int, stride: int = 1
) -> DataFrame:
    """Emit a row with the byte offset ``start`` for every ``stride`` shingles of ``units``, up to the ``final`` offset."""
    with_final_offset = lines.withColumn(
        "final", F.expr(f"greatest(length(units) - {2 * shingle_size - 1}, 1)")
    )
    return with_final_offset.withColumn(
        "start", F.expr(f"explode(sequence(1, final, {2 * stride}))")
    )


def _compute_band_groups(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return ``digest``, first occurrence and ``bands`` per distinct line and band group, without shuffling shingles."""
    num_bands = similarity.bands
    band_rows = similarity.band_rows
    required_hashes = _MIN_HASHES_PER_BIN * num_bands * band_rows
    # Counting characters scans the whole line. A character takes at most four bytes, so byte length is enough for long lines.
    is_long = f"length(units) >= {4 * (required_hashes + similarity.shingle)}"
    last_round = f"if({is_long}, 0, int({required_hashes - 1} DIV greatest(length(line) - {similarity.shingle - 1}, 1)))"
    rounds = _with_utf16_units(lines).selectExpr(
        "*", f"explode(sequence(0, {last_round})) AS sweep"
    )
    shingle_hash = F.expr(
        f"shiftrightunsigned(xxhash64(sweep, substring(units, start, {2 * similarity.shingle})), 32)"
    )
    hashed_df = (
        _explode_shingle_offsets(rounds, similarity.shingle)
        .withColumn("hash", shingle_hash)
        .selectExpr(
            "*",
            f"shiftright(int(hash & 65535) * {num_bands}, 16) AS band",
            f"int(shiftright(hash * {band_rows}, 32)) AS row",
            "shiftleft(bigint(sweep), 32) | hash AS value",
        )
    )
    with_slot = hashed_df.selectExpr("*", f"band % {_BANDS_PER_GROUP} AS slot")
    binned_df = with_slot.selectExpr(
        "*", "band - slot AS first_band", f"slot * {band_rows} + row AS bin"
    )

    def hash_band(slot: int) -> Column:
        min_exprs = ", ".join(
            f"min(value) FILTER (WHERE bin = {slot * band_rows + row})"
            for row in range(band_rows)
        )
        return F.expr(
            f"nvl2(coalesce({min_exprs}), xxhash64(first_band + {slot}L, {min_exprs}), NULL)"
        )

    buckets = F.array(*map(hash_band, range(_BANDS_PER_GROUP)))
    location_aggs = (F.min(name).alias(name) for name in ("doc_id", "position"))
    return binned_df.groupBy("digest", "first_band").agg(
        *location_aggs, buckets.alias("bands")
    )


def _compute_line_signatures(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return one row per distinct line with its ``digest``, first ``doc_id`` and ``position``, and all its ``bands``."""
    band_groups = _compute_band_groups(_distinct_lines(texts), similarity)
    return band_groups.groupBy("digest", "doc_id", "position").agg(
        F.flatten(F.collect_list("bands")).alias("bands")
    )


def _explode_bands(signatures: DataFrame) -> DataFrame:
    return signatures.select(F.explode("bands").alias("bucket"), "digest").where(
        "bucket IS NOT NULL"
    )


def _estimate_bands(
    texts: DataFrame, similarity: LineSimilarity
) -> tuple[float, list[int]]:
    """Estimate the total band count and find hot buckets, which have too many lines for one task.

    Both are computed from a sample and only affect partitioning.
    """
    max_rows = max_rows_per_split(texts.sparkSession)
    fraction = sampling_fraction(max_rows)
    # Sample long texts with higher probability but take a smaller share of their lines, so few texts need to be split.
    probability = F.least(
        F.lit(1.0), fraction * (1 + F.octet_length("text") / _BYTES_PER_SAMPLE)
    )
    sampled_texts = texts.withColumn("chance", probability).where(
        F.rand(0) < F.col("chance")
    )
    lines = sampled_texts.withColumn("text", F.explode(F.split("text", "\n")))
    sampled_lines = lines.where(F.rand(1 << 32) * F.col("chance") < fraction)
    bucket_sizes = (
        _explode_bands(_compute_line_signatures(sampled_lines, similarity))
        .groupBy("bucket")
        .agg((F.count("*") / fraction).alias("work"))
    )
    totals = (
        bucket_sizes.groupBy(F.when(F.col("work") > max_rows, F.col("bucket")))
        .sum("work")
        .collect()
    )
    return sum(row_count for _, row_count in totals), [
        bucket for bucket, _ in totals if bucket is not None
    ]


def _find_band_collisions(
    members: DataFrame, num_blocks: int, hot_buckets: Sequence[int]
) -> DataFrame:
    """Return the (``bucket``, ``digest``) rows of every bucket with multiple members, plus rare false positives.

    Nearly all buckets contain one line, so shuffling a row for each is wasteful. Instead, rows are packed into
    ``num_blocks`` blocks, each sorted to make equal buckets adjacent. The ``hot_buckets`` are already known to have
    multiple members and are spread across blocks by digest to avoid skew.
    """
    bucket = F.col("bucket")
    index_mask = (1 << _INDEX_BITS) - 1
    block_id = F.pmod(
        F.when(bucket.isin(*hot_buckets), F.col("digest")).otherwise(bucket),
        F.lit(num_blocks),
    )
    blocks = members.groupBy(block_id).agg(
        *(F.collect_list(name).alias(f"{name}s") for name in ("bucket", "digest"))
    )
    # Primitive values sort fastest, so replace the low bits of each bucket hash with its array index.
    keys_expr = f"sort_array(transform(buckets, (bucket, index) -> (bucket & {~index_mask}L) | index)) AS keys"
    ranked_df = blocks.selectExpr("buckets", "digests", keys_expr).selectExpr(
        "*", "posexplode_outer(keys) AS (rank, key)"
    )
    matches_prev, matches_next = (
        F.expr(f"shiftright(key ^ get(keys, rank {offset}), {_INDEX_BITS}) = 0")
        for offset in ("- 1", "+ 1")
    )
    member_columns = {
        name: F.expr(f"get({name}s, int(key & {index_mask}))")
        for name in ("bucket", "digest")
    }
    return (
        ranked_df.withColumns(member_columns)
        .where(matches_prev | matches_next | bucket.isin(*hot_buckets))
        .select(*member_columns)
    )


def _shingle_sets(lines: DataFrame, shingle_size: int) -> DataFrame:
    """Return each ``node`` with the distinct 32-bit hashes of its ``shingles``.

    Hashes are computed on exploded rows and then aggregated, because higher-order array functions are interpreted and
    several times slower.
    """
    starts = (f"least(start + {2 * step}, final)" for step in range(_SHINGLES_PER_ROW))
    hash_exprs = (
        f"hash(substring(units, {start}, {2 * shingle_size}))" for start in starts
    )
    offsets = _explode_shingle_offsets(
        _with_utf16_units(lines), shingle_size, _SHINGLES_PER_ROW
    )
    hash_chunks = offsets.selectExpr("node", f"array({', '.join(hash_exprs)}) AS run")
    # Without this explode, the optimizer would inline the hashes into the aggregation, which is also interpreted.
    evaluated_chunks = hash_chunks.select(
        "node", F.explode(F.array("run")).alias("run")
    )
    return evaluated_chunks.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("run"))).alias("shingles")
    )


def _size_filter_sql(size_a: str, size_b: str, percent: int) -> str:
    """Build the SQL size filter: Jaccard similarity cannot exceed the smaller set size divided by the larger."""
    return (
        f"100L * least({size_a}, {size_b}) >= {percent}L * greatest({size_a}, {size_b})"
    )


def _meets_jaccard_threshold(percent: int) -> Column:
    """Check the exact Jaccard similarity of ``a`` and ``b``. Pairs that fail the size filter are not intersected."""
    size_a = "size(a.shingles)"
    size_b = "size(b.shingles)"
    overlap = f"({size_a} - size(array_except(a.shingles, b.shingles)))"
    return F.expr(
        f"{_size_filter_sql(size_a, size_b, percent)} AND {100 + percent}L * {overlap} >= {percent}L * ({size_a} + {size_b})"
    )


def _parity_sketches(sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and a parity bitmap in which every shingle toggles one bit."""
    shingle_bits = sets.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS shingle"
    ).selectExpr(
        "node",
        "size",
        "shiftleft(1L, shingle & 63) AS bit",
        f"shiftright(shingle, 6) & {_PARITY_WORDS - 1} AS word",
    )
    word_exprs = (
        f"coalesce(bit_xor(bit) FILTER (WHERE word = {word}), 0) AS word{word}"
        for word in range(_PARITY_WORDS)
    )
    return shingle_bits.groupBy("node", "size").agg(*map(F.expr, word_exprs))


def _passes_bitmap_filter(percent: int) -> Column:
    """Prefilter candidate pairs by the Hamming distance between their parity bitmaps.

    Shared shingles cancel out, so this distance is a lower bound on the size of the symmetric difference.
    Very dissimilar pairs short-circuit on the size filter or on the first third of their bitmaps.
    Bit counts are summed as doubles because overflow checks would make the generated code too large to compile.
    """

    def within_hamming_bound(num_words: int) -> Column:
        hamming_distance = " + ".join(
            f"double(bit_count(a.word{word} ^ b.word{word}))"
            for word in range(num_words)
        )
        return F.expr(
            f"({hamming_distance}) * {100 + percent} <= (double(a.size) + b.size) * {100 - percent}"
        )

    size_filter = F.expr(_size_filter_sql("a.size", "b.size", percent))
    return (
        size_filter
        & within_hamming_bound(_PARITY_WORDS // 3)
        & within_hamming_bound(_PARITY_WORDS)
    )


def _positions_to_keep(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``kept``, the positions of its lines that come first in their connected component."""
    candidates = lines.where("node IS NOT NULL").select("node", "doc_id", "position")
    node_roots = components.union(
        components.select("root").distinct().select("root", "root")
    )
    representatives = (
        candidates.join(node_roots, "node")
        .groupBy("root")
        .agg(F.min(F.struct("doc_id", "position")).alias("first"))
    )
    non_candidates = lines.where("node IS NULL").select("doc_id", "position")
    keep_positions = non_candidates.union(
        candidates.join(node_roots, "node", "anti").drop("node")
    ).union(representatives.select("first.*"))
    return (
        keep_positions.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("position").alias("kept"))
    )


def _filter_lines_by_position(docs: DataFrame, keep_positions: DataFrame) -> DataFrame:
    lines = F.split(F.coalesce("doc.text", F.lit("")), "\n")
    split_df = join_by_doc_id(docs, keep_positions, "left").select(
        "doc", F.coalesce("kept", F.array()).alias("kept"), lines.alias("lines")
    )
    blank_positions = F.array_compact(
        F.transform("lines", lambda line, position: F.when(~_has_words(line), position))
    )
    with_counts = split_df.withColumn("blank", blank_positions).withColumn(
        "n_lines", (F.size("lines") - F.size("blank")).cast("long")
    )
    n_removed = F.col("n_lines") - F.size("kept")
    remaining_lines = F.transform(
        F.sort_array(F.concat("kept", "blank")),
        lambda position: F.get("lines", position),
    )
    text = F.when(n_removed == 0, F.col("doc.text")).otherwise(
        F.array_join(remaining_lines, "\n")
    )
    return with_counts.select(
        F.col("doc").withField("text", text).alias("doc"),
        "n_lines",
        n_removed.alias("n_removed"),
    )
