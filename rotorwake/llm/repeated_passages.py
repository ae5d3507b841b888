"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A window is a substring of `min_bytes` bytes within one text. No single task can index the whole
corpus, so windows are partitioned into shards such that identical ones end up co-located:

1. A window's anchor (minimiser) is its half-length substring with the lowest hash. Identical windows
   have the same anchor, and adjacent windows usually do too, so there is one row per run of windows.
2. Windows whose anchor occurs once cannot be duplicates. The rest get a partition key, `home`, derived
   from the anchor's first occurrence. A copied passage is therefore shuffled in long segments.
3. Each shard finds its duplicate windows using its Burrows-Wheeler transform.
4. A hot anchor too large for one shard is salted across several. Each of these forwards one copy of
   every distinct window to the next pass, whose longer anchors are more selective. The final passes
   use the whole window as the anchor, by which point few copies of any window remain.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwake.arrow_groups import rebatch_by_group
from rotorwake.llm.burrows_wheeler import compute_substring_ids
from rotorwake.llm.corpus import DOC_KEY, select_keyed_texts, bind_once, materialise
from rotorwake.llm.spans import apply_edits, merge_edits
from rotorwake.llm.tokens import (
    compute_chunk_boundaries,
    concat_ranges,
    split_batches,
    lengths_to_offsets,
    value_lengths,
)
from rotorwake.session import get_shuffle_partitions

_SLICE_KEY = [*DOC_KEY, "slice_start"]
_BATCH_BYTES = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_RUN_SCHEMA = "doc_id LONG, text_hash INT, slice_start INT, first INT, n_windows INT, anchor LONG, hits INT"
_MATCH_SCHEMA = (
    "doc_id LONG, text_hash INT, start_byte LONG, end_byte LONG, data BINARY"
)


class PassageDedupConfig(NamedTuple):
    """Deduplication settings. `min_bytes` is the minimum duplicate length; the rest only affect performance.

    Texts are read in slices of `slice_windows` windows, and a partition key covers `home_windows` windows.
    Anchors with over `anchor_bytes` of text are salted, and key groups are packed into shards of `shard_bytes`.
    """

    min_bytes: int = 200
    slice_windows: int = 1 << 16
    home_windows: int = 1 << 11
    anchor_bytes: int = 1 << 16
    shard_bytes: int = 1 << 18


def _slice_texts(texts: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Split texts into overlapping byte slices to bound row size. Each window falls in exactly one slice."""

    def split_into_slices(data: Column) -> Column:
        def build_slice(start: Column) -> Column:
            slice_data = F.substring(
                data, start + 1, F.lit(rule.slice_windows + rule.min_bytes - 1)
            )
            return F.struct(start.alias("slice_start"), slice_data.alias("data"))

        return F.transform(
            F.sequence(
                F.lit(0), F.length(data) - rule.min_bytes, F.lit(rule.slice_windows)
            ),
            build_slice,
        )

    eligible_texts = texts.filter(F.octet_length("text") >= rule.min_bytes)
    return eligible_texts.select(
        *DOC_KEY, F.inline(bind_once(F.col("text").cast("binary"), split_into_slices))
    )


def _extract_windows(
    batch: pa.RecordBatch, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated `data` buffer, the row and window offsets into it, and each window's row index."""
    lengths = value_lengths(batch["data"])
    row_starts = lengths_to_offsets(lengths)
    window_counts = lengths - min_bytes + 1
    text = np.frombuffer(b"".join(batch["data"].to_pylist()), np.uint8)
    return (
        text,
        row_starts,
        concat_ranges(row_starts, window_counts),
        np.repeat(np.arange(len(batch)), window_counts),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_anchor_runs(
    batches: Iterable[pa.RecordBatch], rule: PassageDedupConfig, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows sharing an anchor of `length` bytes. `hits` counts a run's distinct anchor positions."""
    max_batch_bytes = _BATCH_BYTES + rule.slice_windows + rule.min_bytes
    powers = np.cumprod(np.full(max_batch_bytes, _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(max_batch_bytes, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    ) * np.uint64(_HASH_BASE)
    for batch in split_batches(batches, "data", _BATCH_BYTES):
        text, row_starts, window_starts, rows = _extract_windows(batch, rule.min_bytes)
        prefix_sums = np.append(np.uint64(0), np.cumsum(text * powers[: len(text)]))
        hashes = (prefix_sums[length:] - prefix_sums[:-length]) * inverse_powers[
            : len(text) - length + 1
        ]
        # Pack the position into the low bits so that the minimum key also locates the leftmost minimum hash.
        keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        anchor_starts = (
            _sliding_minimum(keys, rule.min_bytes - length + 1)[window_starts]
            & _POSITION_MASK
        ).view(np.int64)
        change_indices = np.flatnonzero(np.diff(anchor_starts, prepend=-1))
        anchors, rows = (
            hashes[anchor_starts[change_indices]].view(np.int64),
            rows[change_indices],
        )
        run_starts = np.flatnonzero(
            np.append(True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1]))
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows[run_starts]) for name in _SLICE_KEY},
                "first": (
                    window_starts[change_indices[run_starts]]
                    - row_starts[rows[run_starts]]
                ).astype(np.int32),
                "n_windows": np.diff(
                    change_indices[run_starts], append=len(window_starts)
                ).astype(np.int32),
                "anchor": anchors[run_starts],
                "hits": np.diff(run_starts, append=len(change_indices)).astype(
                    np.int32
                ),
            }
        )


def _build_candidate_segments(
    slices: DataFrame, rule: PassageDedupConfig, anchor_length: int
) -> DataFrame:
    """Return contiguous segments of candidate duplicate windows, with their partition key `home` and `salted` flag."""
    runs = materialise(
        slices.mapInArrow(
            partial(_find_anchor_runs, rule=rule, length=anchor_length), _RUN_SCHEMA
        ),
        "anchors",
    )
    slice_hash = F.xxhash64(*_SLICE_KEY)
    location_key = F.shiftleft(slice_hash, 24).bitwiseOR(
        F.floor(F.col("first") / rule.home_windows)
    )
    anchor_stats = runs.groupBy("anchor").agg(
        F.sum("hits").alias("hits"),
        F.sum(F.col("n_windows") + rule.min_bytes).alias("load"),
        F.min(location_key).alias("place"),
    )
    # Round up to a power of two so that adjacent anchors get the same salt and their windows stay in one segment.
    n_salts = F.pow(
        2, F.greatest(F.ceil(F.log2(F.col("load") / rule.anchor_bytes)), F.lit(0))
    ).cast("long")
    repeated_anchors = materialise(
        anchor_stats.filter(F.col("hits") > 1).select(
            "anchor", "place", n_salts.alias("salts")
        ),
        "homes",
    )
    partition_key = F.xxhash64("place", "salts", F.pmod(slice_hash, "salts"))
    keyed_runs = runs.join(repeated_anchors, "anchor").select(
        *_SLICE_KEY,
        "first",
        "n_windows",
        partition_key.alias("home"),
        (F.col("salts") > 1).alias("salted"),
    )
    running_window = (
        Window.partitionBy(*_SLICE_KEY)
        .orderBy("home", "first")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    island_id = (
        F.col("first") + F.col("n_windows") - F.sum("n_windows").over(running_window)
    )
    islands = (
        keyed_runs.repartition(*_SLICE_KEY).distinct().withColumn("skipped", island_id)
    )
    segments = islands.groupBy(*_SLICE_KEY, "home", "salted", "skipped").agg(
        F.min("first").alias("first"), F.sum("n_windows").cast("int").alias("n_windows")
    )
    return materialise(segments.drop("skipped"), "pieces")


def _search_shard(shard: pa.RecordBatch, min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield spans of duplicate windows, then spans of distinct salted windows with their `data` for the next pass."""
    text, row_starts, window_starts, rows = _extract_windows(shard, min_bytes)
    substring_ids = compute_substring_ids(text, min_bytes)[window_starts]
    offsets = shard["start_byte"].to_numpy() - row_starts

    def build_spans(mask: np.ndarray, with_data: bool) -> pa.RecordBatch:
        same_run = mask[1:] & mask[:-1] & (rows[1:] == rows[:-1])
        is_run_start = mask & ~np.append(False, same_run)
        is_run_end = mask & ~np.append(same_run, False)
        starts = window_starts[is_run_start]
        ends = window_starts[is_run_end] + min_bytes
        data = [
            text[start:end].tobytes() if with_data else None
            for start, end in zip(starts, ends)
        ]
        return pa.record_batch(
            {
                **{name: shard[name].take(rows[is_run_start]) for name in DOC_KEY},
                "start_byte": offsets[rows[is_run_start]] + starts,
                "end_byte": offsets[rows[is_run_start]] + ends,
                "data": pa.array(data, pa.binary()),
            }
        )

    yield build_spans(np.bincount(substring_ids)[substring_ids] > 1, with_data=False)

    salted_indices = np.flatnonzero(
        shard["salted"].to_numpy(zero_copy_only=False)[rows]
    )
    next_pass_mask = np.zeros(len(window_starts), bool)
    next_pass_mask[
        salted_indices[np.unique(substring_ids[salted_indices], return_index=True)[1]]
    ] = True
    yield build_spans(next_pass_mask, with_data=True)


def _search_shards(
    batches: Iterable[pa.RecordBatch], rule: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch, boundaries in rebatch_by_group(batches, ["home"]):
        group_bytes = np.add.reduceat(value_lengths(batch["data"]), boundaries[:-1])
        for start, end in pairwise(
            boundaries[compute_chunk_boundaries(group_bytes, rule.shard_bytes)]
        ):
            yield from _search_shard(batch[start:end], rule.min_bytes)


def _run_search_pass(
    slices: DataFrame, rule: PassageDedupConfig, anchor_length: int
) -> DataFrame:
    """Partition the windows of `slices` into shards, search each for duplicates and materialise the results."""
    segments = slices.join(
        _build_candidate_segments(slices, rule, anchor_length), _SLICE_KEY
    ).select(
        *DOC_KEY,
        "home",
        "salted",
        (F.col("slice_start") + F.col("first")).alias("start_byte"),
        F.substring(
            "data", F.col("first") + 1, F.col("n_windows") + (rule.min_bytes - 1)
        ).alias("data"),
    )
    partitioned = segments.repartition(
        get_shuffle_partitions(slices.sparkSession), "home"
    ).sortWithinPartitions("home")
    return materialise(
        partitioned.mapInArrow(partial(_search_shards, rule=rule), _MATCH_SCHEMA),
        "repeats",
    )


def _find_repeated_spans(texts: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Return (DOC_KEY, start_byte, end_byte) spans that together cover exactly the duplicate windows."""
    width = rule.min_bytes
    unsalted_rule = rule._replace(anchor_bytes=sys.maxsize)
    passes = [
        (rule, width - width // 2),
        (rule, width - width // 16),
        (rule, width),
        (unsalted_rule, width),
    ]
    slices, spans = _slice_texts(texts, rule), []
    for pass_rule, anchor_length in passes:
        results = _run_search_pass(slices, pass_rule, anchor_length)
        spans.append(results.filter(F.col("data").isNull()).drop("data"))
        slice_start = F.col("start_byte").cast("int").alias("slice_start")
        slices = results.filter(F.col("data").isNotNull()).select(
            *DOC_KEY, slice_start, "data"
        )
        if slices.isEmpty():
            break
    return reduce(DataFrame.union, spans)


def remove_repeated_passages(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove every byte covered by a window that also occurs elsewhere, in the same text or another.

    Returns `doc_id`, `n_bytes`, `removed` (the merged spans as `start_byte` and exclusive `end_byte`)
    and `kept` (the remaining bytes). Texts are processed as UTF-8 bytes, so a removal may split a
    character. All occurrences are removed, including overlapping ones; no copy is retained.

    Null, empty and short texts are unchanged. Duplicate rows count as repeats too.
    """
    if (
        min(rule) < 1
        or rule.min_bytes + rule.slice_windows + _BATCH_BYTES > _POSITION_MASK
    ):
        raise ValueError(
            "sizes must be positive, and a slice with its overlap must be below 16 MB"
        )
    texts = select_keyed_texts(docs)
    deletions = merge_edits(
        _find_repeated_spans(texts, rule).withColumn("replacement", F.lit(""))
    )
    return texts.join(deletions, DOC_KEY, "left").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce(
            F.transform("edits", lambda edit: edit.dropFields("replacement")), F.array()
        ).alias("removed"),
        apply_edits(F.col("text"), F.col("edits")).alias("kept"),
    )
