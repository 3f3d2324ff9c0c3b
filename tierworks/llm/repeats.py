"""Detection of hashed passages that occur in more than one document.

There is about one entry per word of the corpus, so entries are shuffled in columnar blocks instead of individual rows.
Each batch first resolves its own duplicate keys map-side and forwards only the smallest document id for comparison. A
hot key that occurs in a third of all documents is therefore sent to its bucket once per batch.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierworks.llm.words import mix64, split_batches
from tierworks.operators.skew import task_count

# Equal-length columns of 64-bit integers, including ``doc_id``.
Entries = dict[str, np.ndarray]

# This much text produces about a million entries.
_TEXT_BYTES_PER_BUCKET = 8 << 20


def estimate_bucket_count(texts: DataFrame) -> int:
    """Estimate how many buckets are needed for each to fit in a task's memory, regardless of corpus size."""
    total_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        task_count(texts.sparkSession), math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET)
    )


def find_duplicate_entries(
    texts: DataFrame,
    extract: Callable[[pa.RecordBatch], Entries],
    keys: Sequence[str],
    value_col: str,
    num_buckets: int,
    spare_first: bool = False,
) -> DataFrame:
    """Find each document's entries whose ``keys`` also occur in another document.

    Returns ``doc_id`` and ``repeated``, the sorted distinct ``value_col`` values of those entries. ``extract`` builds
    the entries for a batch of ``texts``. With ``spare_first``, the other document must have a smaller id. Documents
    with no duplicate entries are omitted.
    """
    output_cols = ["doc_id", value_col]
    shuffle_cols = list(dict.fromkeys([*output_cols, *keys]))

    def find_duplicates(entries: Entries) -> tuple[Entries, np.ndarray]:
        min_ids, max_ids = _min_max_doc_ids(entries, keys)
        is_duplicate = min_ids < (entries["doc_id"] if spare_first else max_ids)
        return _take(entries, output_cols, is_duplicate), min_ids == entries["doc_id"]

    def find_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            entries = extract(batch)
            duplicates, is_first = find_duplicates(entries)
            blocks = [
                _to_blocks(
                    _take(entries, shuffle_cols, is_first),
                    keys[-1],
                    num_buckets,
                    settled=False,
                ),
                _to_blocks(duplicates, "doc_id", num_buckets, settled=True),
            ]
            yield from pa.concat_tables(blocks, promote_options="default").to_batches()

    def find_across_batches(blocks: pa.Table) -> pa.Table:
        known_duplicates = _from_blocks(blocks.filter(blocks["settled"]), output_cols)
        new_duplicates, _ = find_duplicates(
            _from_blocks(blocks.filter(pc.invert(blocks["settled"])), shuffle_cols)
        )
        duplicates = {
            name: np.concatenate([known_duplicates[name], new_duplicates[name]])
            for name in output_cols
        }
        return _to_blocks(duplicates, "doc_id", num_buckets, settled=True)

    def group_by_document(blocks: pa.Table) -> pa.Table:
        entries = _from_blocks(blocks, output_cols)
        ordered = _take(
            entries, output_cols, np.lexsort([entries[value_col], entries["doc_id"]])
        )
        doc_ids, values = _take(
            ordered, output_cols, _run_starts(*ordered.values())
        ).values()
        starts = _run_starts(doc_ids)
        return pa.table(
            {"doc_id": doc_ids[starts], "repeated": _to_list_array(values, starts)}
        )

    key_buckets = texts.mapInArrow(
        find_within_batches, _block_schema(shuffle_cols)
    ).groupBy("bucket")
    duplicate_blocks = key_buckets.applyInArrow(
        find_across_batches, _block_schema(output_cols)
    )
    return duplicate_blocks.groupBy("bucket").applyInArrow(
        group_by_document, "doc_id bigint, repeated array<bigint>"
    )


def _min_max_doc_ids(
    entries: Entries, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each entry, the minimum and maximum ``doc_id`` among entries with the same keys."""
    order = np.argsort(entries[keys[0]])
    starts = _run_starts(*_take(entries, keys, order).values())
    if len(_run_starts(entries[keys[0]][order[starts]])) < len(starts):
        # Different groups collide on the first key, so sorting by it alone may have interleaved them.
        order = np.lexsort([entries[key] for key in keys])
        starts = _run_starts(*_take(entries, keys, order).values())
    group_ids = np.empty_like(order)
    group_ids[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    doc_ids = entries["doc_id"][order]
    return (
        np.minimum.reduceat(doc_ids, starts)[group_ids],
        np.maximum.reduceat(doc_ids, starts)[group_ids],
    )


def _block_schema(columns: Sequence[str]) -> str:
    return ", ".join(
        [
            "bucket bigint",
            "settled boolean",
            *(f"{name} array<bigint>" for name in columns),
        ]
    )


def _to_blocks(
    entries: Entries, partition_key: str, num_buckets: int, settled: bool
) -> pa.Table:
    """Hash-partition the entries into one row per bucket, with a list for each column."""
    bucket_ids = (mix64(entries[partition_key]) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    # A stable sort keeps the entries of a document together, and runs of the same id compress well.
    order = np.argsort(bucket_ids, kind="stable")
    starts = _run_starts(bucket_ids[order])
    metadata = {
        "bucket": bucket_ids[order[starts]].astype(np.int64),
        "settled": np.full(len(starts), settled),
    }
    return pa.table(
        metadata
        | {
            name: _to_list_array(column[order], starts)
            for name, column in entries.items()
        }
    )


def _from_blocks(blocks: pa.Table, columns: Sequence[str]) -> Entries:
    return {name: pc.list_flatten(blocks[name]).to_numpy() for name in columns}


def _take(entries: Entries, columns: Sequence[str], selection: np.ndarray) -> Entries:
    return {name: entries[name][selection] for name in columns}


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def _to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(starts, len(values)), values)
