"""Self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Compute a MinHash signature for each text and split it into bands. Deduplicate exact copies.
2. Shuffle on the band hashes to find the buckets that contain more than one text.
3. Assign texts that share buckets to blocks of bounded size. Two blocks that share a bucket form
   a tile, so each pair is compared in at most one tile and a bucket never has to fit in one task.
4. Verify the candidates in each tile by comparing their full n-gram sets.

Candidate pairs are never materialised as rows. Large groups of near duplicates also avoid pairwise
comparison: each text is compared with a centroid, the n-grams that most of them contain. Jaccard
distance obeys the triangle inequality, so the texts within half the maximum distance of the centroid
(the group's core) are all linked to each other, and their links are counted by aggregation. Only
pairs with a text outside the core are verified in tiles.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwake.arrow_groups import rebatch_by_group
from rotorwake.llm.components import connected_components
from rotorwake.llm.corpus import (
    DOC_KEY,
    join_skewed_aggregates,
    select_keyed_texts,
    keep_documents,
    materialise,
    exclude_documents,
)
from rotorwake.llm.tokens import (
    flatten_tokens,
    fold,
    hash_strings,
    concat_ranges,
    split_batches,
    lengths_to_offsets,
)
from rotorwake.session import get_shuffle_partitions

_TILE_KEY = ["low_block", "high_block"]
_BATCH_BYTES = 1 << 20
_NGRAMS_PER_MATMUL = 4096


class JaccardConfig(NamedTuple):
    """Similarity threshold, LSH and blocking settings for the Jaccard self-join.

    A pair exactly at `threshold` shares a band with probability `recall`; more similar pairs do so
    more often. A block holds about `block_texts` texts or `block_grams` n-grams, whichever is less.
    Candidate groups that span more than `crowd_blocks` blocks are searched for a core.
    """

    words_per_gram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_texts: int = 256
    block_grams: int = 1 << 18
    crowd_blocks: int = 4


def choose_banding(rule: JaccardConfig) -> tuple[int, int]:
    """Return (bands, rows per band) for the most selective banding that meets the recall within `max_hashes`."""
    if not (0 < rule.threshold <= 1 and 0 < rule.recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    for rows in range(rule.max_hashes, 0, -1):
        for bands in range(1, rule.max_hashes // rows + 1):
            if 1 - math.pow(1 - rule.threshold**rows, bands) >= rule.recall:
                return bands, rows
    raise ValueError(f"{rule.max_hashes} hashes cannot reach a recall of {rule.recall}")


def _hash_ngrams(texts: pa.Array, words_per_gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all n-grams in text order, and the n-gram count per text."""
    tokens = flatten_tokens(pc.utf8_split_whitespace(texts))
    word_hashes = np.append(
        hash_strings(pc.utf8_lower(tokens.vocabulary))[tokens.codes], np.uint64(0)
    )
    counts = np.where(
        tokens.lengths > 0, np.maximum(tokens.lengths - words_per_gram + 1, 1), 0
    )
    starts = concat_ranges(lengths_to_offsets(tokens.lengths), counts)
    text_ends = np.repeat(np.cumsum(tokens.lengths), counts)
    ngrams = np.zeros(len(starts), np.uint64)
    for offset in range(words_per_gram):
        ngrams = fold(
            ngrams,
            word_hashes[np.where(starts + offset < text_ends, starts + offset, -1)],
        )
    return ngrams, counts


def _compute_minhash_sketches(
    batches: Iterable[pa.RecordBatch], rule: JaccardConfig, bands: int, rows: int
) -> Iterator[pa.RecordBatch]:
    seeds = [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(2 * bands * rows)]
    permutations = np.array(seeds, np.uint32).reshape(bands, rows, 2)
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        ngrams, counts = _hash_ngrams(batch["text"], rule.words_per_gram)
        starts, non_empty = lengths_to_offsets(counts), counts > 0
        values = (ngrams >> np.uint64(32)).astype(np.uint32)
        buckets = np.zeros((len(batch), bands), np.uint64)
        for band in range(bands):
            bucket = np.full(non_empty.sum(), (band + 1) << 32, np.uint64)
            for factor, shift in permutations[band]:
                bucket = fold(
                    bucket,
                    np.minimum.reduceat(values * factor + shift, starts[non_empty]),
                )
            buckets[non_empty, band] = bucket
        digests = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in np.split(ngrams, starts[1:])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "digest": pa.array(digests, pa.binary()),
                "n_grams": counts,
                "buckets": pa.array(list(buckets.view(np.int64)), pa.list_(pa.int64())),
            }
        )


def _deduplicate_exact(
    texts: DataFrame, rule: JaccardConfig
) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct text, with its minimum id and `copies` count, and an id-to-`digest` mapping."""
    bands, rows = choose_banding(rule)
    schema = (
        "doc_id LONG, text_hash INT, digest BINARY, n_grams LONG, buckets ARRAY<LONG>"
    )
    min_sketch = F.min(F.struct(*DOC_KEY, "digest", "n_grams", "buckets")).alias(
        "sketch"
    )
    sketches = texts.mapInArrow(
        partial(_compute_minhash_sketches, rule=rule, bands=bands, rows=rows), schema
    )
    sketches = materialise(
        sketches.groupBy("doc_id").agg(min_sketch).select("sketch.*"), "sketches"
    )
    non_empty = sketches.filter(F.col("digest").isNotNull())
    unique_sketches = (
        non_empty.groupBy("digest")
        .agg(min_sketch, F.count("*").alias("copies"))
        .select("sketch.*", "copies")
    )
    return materialise(unique_sketches, "originals"), sketches.select(
        "doc_id", "digest"
    )


def _find_candidate_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, hub) for buckets with multiple texts; `hub` is the bucket's minimum id."""
    postings = unique_sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_stats = postings.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("hub")
    )
    return materialise(
        join_skewed_aggregates(
            postings, bucket_stats.filter(F.col("size") > 1).drop("size"), "bucket"
        ),
        "buckets",
    )


def _assign_candidate_groups(
    unique_sketches: DataFrame, postings: DataFrame
) -> DataFrame:
    """Assign a candidate group (`family`) to each text that shares a bucket, with `in_core` set to false.

    The group id is the minimum id reachable within two bucket hops, which keeps near duplicates together.
    """
    min_hub = F.min("hub").alias("hub")
    doc_buckets = postings.drop("hub")
    bucket_hubs = (
        doc_buckets.join(postings.groupBy("doc_id").agg(min_hub), "doc_id")
        .groupBy("bucket")
        .agg(min_hub)
    )
    doc_hubs = (
        join_skewed_aggregates(doc_buckets, bucket_hubs, "bucket")
        .groupBy("doc_id")
        .agg(min_hub)
    )
    members = unique_sketches.select(
        *DOC_KEY, "copies", "n_grams", F.lit(False).alias("in_core")
    )
    return materialise(
        members.join(doc_hubs.withColumnRenamed("hub", "family"), "doc_id"), "families"
    )


def _join_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one text row per member. This is the only shuffle of the whole corpus."""
    return materialise(
        texts.join(members, DOC_KEY, "left_semi").dropDuplicates(DOC_KEY),
        "candidate-texts",
    )


def _assign_blocks(members: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Add a `block` column, salting groups that are too large for one block into `n_blocks`."""
    weight = F.greatest("n_grams", F.lit(rule.block_grams // rule.block_texts))
    block_counts = members.groupBy("family").agg(
        F.ceil(F.sum(weight) / rule.block_grams).alias("n_blocks")
    )
    block = F.xxhash64("family", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
    return join_skewed_aggregates(members, block_counts, "family").withColumn(
        "block", block
    )


def _build_ngram_sets(texts: pa.Array, words_per_gram: int) -> list[np.ndarray]:
    ngrams, counts = _hash_ngrams(texts, words_per_gram)
    return [
        np.unique(hashes)
        for hashes in np.split(ngrams.view(np.int64), lengths_to_offsets(counts)[1:])
    ]


def _find_core_ids(
    large_groups: DataFrame, texts: DataFrame, rule: JaccardConfig
) -> DataFrame:
    """Return the ids within half the maximum distance of their group's centroid, evaluated per block.

    The centroid is estimated from one block. Any n-gram set yields correct links; a poor estimate only yields fewer.
    """

    def compute_centroid(block: pa.Table) -> pa.Table:
        ngram_sets = _build_ngram_sets(
            block["text"].combine_chunks(), rule.words_per_gram
        )
        ngrams, doc_freqs = np.unique(np.concatenate(ngram_sets), return_counts=True)
        centroid = pa.array(
            [ngrams[2 * doc_freqs > len(ngram_sets)]], pa.list_(pa.int64())
        )
        return pa.table({"family": block["family"][:1], "centre": centroid})

    def filter_near_centroid(block: pa.Table, centroids: pa.Table) -> pa.Table:
        ngram_sets = _build_ngram_sets(
            block["text"].combine_chunks(), rule.words_per_gram
        )
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        centroid = centroids["centre"][0].values.to_numpy()
        overlap = np.add.reduceat(
            np.isin(np.concatenate(ngram_sets), centroid),
            lengths_to_offsets(sizes),
            dtype=np.int64,
        )
        return block.select(["doc_id"]).filter(
            overlap / (sizes + len(centroid) - overlap) > (1 + rule.threshold) / 2
        )

    texts = materialise(texts.join(large_groups, DOC_KEY), "crowd-texts")
    blocks = large_groups.select("family", "block").distinct()
    first_blocks = texts.join(
        blocks.groupBy("family").agg(F.min("block").alias("block")),
        "block",
        "left_semi",
    )
    centroids = first_blocks.groupBy("family").applyInArrow(
        compute_centroid, "family LONG, centre ARRAY<LONG>"
    )
    cogrouped = texts.groupBy("block").cogroup(
        join_skewed_aggregates(blocks, centroids, "family").groupBy("block")
    )
    return cogrouped.applyInArrow(filter_near_centroid, "doc_id LONG")


def _split_off_cores(
    members: DataFrame, texts: DataFrame, rule: JaccardConfig
) -> DataFrame:
    """Return `members` with the core of each large candidate group moved to a separate group."""
    large_groups = _assign_blocks(members, rule).filter(
        F.col("n_blocks") > rule.crowd_blocks
    )
    large_groups = materialise(
        large_groups.select(*DOC_KEY, "family", "block"), "crowds"
    )
    if large_groups.isEmpty():
        return members
    cores = _find_core_ids(large_groups, texts, rule).withColumn("in_core", F.lit(True))
    flagged = (
        members.drop("in_core").join(cores, "doc_id", "left").fillna({"in_core": False})
    )
    return materialise(
        flagged.withColumn("family", F.xxhash64("family", "in_core")), "cores"
    )


def _summarise_core_links(members: DataFrame) -> DataFrame:
    """Aggregate the links within each core, matching what `_summarise_links` would return if it were a tile."""
    cores = members.filter("in_core")
    totals = cores.groupBy("family").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("n_docs")
    )
    return join_skewed_aggregates(cores, totals, "family").selectExpr(
        "doc_id AS copy_of", "root", "n_docs - copies AS n_links"
    )


def _tiles(
    texts: DataFrame, postings: DataFrame, members: DataFrame, rule: JaccardConfig
) -> DataFrame:
    """Replicate each text for every block outside its own core that it shares a bucket with, sorted by tile."""
    bucket_blocks = postings.join(_assign_blocks(members, rule), "doc_id").groupBy(
        "bucket", "family", "in_core", "block"
    )
    # Pair blocks rather than texts within a bucket. Each list holds one block's texts, at most once per band.
    bucket_blocks = materialise(
        bucket_blocks.agg(
            F.collect_list(F.struct(*DOC_KEY, "copies")).alias("members")
        ),
        "blocks",
    )
    right_blocks = bucket_blocks.selectExpr(
        "bucket", "family AS host", "block AS other"
    )
    # Join groups before expanding to their blocks, so block pairs within a core are never generated.
    left_blocks = join_skewed_aggregates(
        bucket_blocks, right_blocks.drop("other").distinct(), "bucket"
    ).filter("NOT in_core OR family <> host")
    block_pairs = left_blocks.join(right_blocks, ["bucket", "host"]).groupBy(
        "block", "other"
    )
    tile_members = block_pairs.agg(
        F.array_distinct(F.flatten(F.collect_list("members"))).alias("members")
    ).select(
        F.inline("members"),
        "block",
        F.least("block", "other").alias("low_block"),
        F.greatest("block", "other").alias("high_block"),
    )
    tiles = texts.join(tile_members, DOC_KEY).repartition(
        get_shuffle_partitions(texts.sparkSession), *_TILE_KEY
    )
    return tiles.sortWithinPartitions(*_TILE_KEY)


def _compute_jaccard_matrix(texts: pa.Array, words_per_gram: int) -> np.ndarray:
    """Compute pairwise Jaccard similarities from products of the texts' n-gram incidence matrix."""
    ngrams, counts = _hash_ngrams(texts, words_per_gram)
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    text_indices = np.repeat(np.arange(len(texts)), counts)[order]
    is_new_ngram = np.append(True, ngrams[1:] != ngrams[:-1])
    is_distinct = is_new_ngram | np.append(True, text_indices[1:] != text_indices[:-1])
    is_new_ngram = is_new_ngram[is_distinct]
    text_indices = text_indices[is_distinct]
    sizes = np.bincount(text_indices, minlength=len(texts))
    is_shared = ~(is_new_ngram & np.append(is_new_ngram[1:], True))
    columns = np.cumsum(is_new_ngram[is_shared]) - 1
    text_indices = text_indices[is_shared]
    overlap = np.zeros((len(texts), len(texts)))
    chunk_bounds = np.append(
        np.flatnonzero(np.diff(columns // _NGRAMS_PER_MATMUL, prepend=-1)), len(columns)
    )
    for start, end in pairwise(chunk_bounds):
        incidence = np.zeros(
            (len(texts), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[text_indices[start:end], columns[start:end] - columns[start]] = 1
        overlap += incidence @ incidence.T
    return overlap / (sizes[:, None] + sizes - overlap)


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], rule: JaccardConfig
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each tile sorted by id, with a similarity matrix that is zero except for its linked pairs."""
    for batch, tile_bounds in rebatch_by_group(batches, _TILE_KEY):
        for start, end in pairwise(tile_bounds):
            tile = batch[start:end]
            tile = tile.take(np.unique(tile["doc_id"].to_numpy(), return_index=True)[1])
            blocks = tile["block"].to_numpy()
            is_single_block = tile["low_block"][0] == tile["high_block"][0]
            pair_mask = (
                ~np.eye(len(tile), dtype=bool)
                if is_single_block
                else blocks[:, None] != blocks
            )
            similarity = _compute_jaccard_matrix(tile["text"], rule.words_per_gram)
            yield tile, np.where(
                pair_mask & (similarity >= rule.threshold), similarity, 0
            )


def _emit_similar_pairs(
    batches: Iterable[pa.RecordBatch], rule: JaccardConfig
) -> Iterator[pa.RecordBatch]:
    for tile, similarity in _verify_tiles(batches, rule):
        left, right = np.nonzero(np.triu(similarity))
        ids = tile["doc_id"].to_numpy()
        yield pa.record_batch(
            {
                "doc_id": ids[left],
                "other_id": ids[right],
                "jaccard": similarity[left, right],
            }
        )


def _summarise_links(
    batches: Iterable[pa.RecordBatch], rule: JaccardConfig
) -> Iterator[pa.RecordBatch]:
    """For each linked text in a tile, yield its linked document count and its connected component's minimum id."""
    for tile, similarity in _verify_tiles(batches, rule):
        adjacency = similarity > 0
        roots, prev_roots = np.arange(len(tile)), None
        while not np.array_equal(roots, prev_roots):
            prev_roots = roots
            roots = roots[np.where(adjacency, roots, roots[:, None]).min(axis=1)]
        ids = tile["doc_id"].to_numpy()
        n_links = adjacency @ tile["copies"].to_numpy()
        yield pa.record_batch(
            {"copy_of": ids, "root": ids[roots], "n_links": n_links}
        ).filter(n_links > 0)


def _compute_links(
    texts: DataFrame, unique_sketches: DataFrame, rule: JaccardConfig
) -> DataFrame:
    """Return (copy_of, root, n_links) from all cores and tiles. Each link is counted in exactly one of them."""
    postings = _find_candidate_buckets(unique_sketches)
    candidate_groups = _assign_candidate_groups(unique_sketches, postings)
    texts = _join_member_texts(candidate_groups, texts)
    members = _split_off_cores(candidate_groups, texts, rule)
    schema = "copy_of LONG, root LONG, n_links LONG"
    tile_links = _tiles(texts, postings, members, rule).mapInArrow(
        partial(_summarise_links, rule=rule), schema
    )
    return materialise(tile_links.union(_summarise_core_links(members)), "linked-texts")


def find_similar_pairs(
    docs: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return (doc_id, other_id, jaccard) for each similar pair of distinct texts, identified by their minimum ids.

    `doc_id` is the smaller of the two. `cluster_near_duplicates` maps exact duplicates to these ids, and is
    the better choice when a text may have a very large number of near duplicates.
    """
    texts = select_keyed_texts(docs)
    unique_sketches, _ = _deduplicate_exact(texts, rule)
    postings = _find_candidate_buckets(unique_sketches)
    members = _assign_candidate_groups(unique_sketches, postings)
    tiles = _tiles(_join_member_texts(members, texts), postings, members, rule)
    return tiles.mapInArrow(
        partial(_emit_similar_pairs, rule=rule),
        "doc_id LONG, other_id LONG, jaccard DOUBLE",
    )


def cluster_near_duplicates(
    docs: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Cluster near duplicates, returning one row per `doc_id` with `class_id`, `n_links` and `copy_of`.

    Texts are tokenised on whitespace and lowercased. `class_id` is the minimum id in the connected
    component, `n_links` the number of other documents at or above the threshold, including exact
    duplicates, and `copy_of` the minimum id with identical tokens.

    A text shorter than an n-gram counts as one n-gram. A null or blank text has no links.
    Rows that share an id are one document; if their texts differ, the one with the lowest hash is used.
    """
    texts = select_keyed_texts(docs)
    unique_sketches, doc_digests = _deduplicate_exact(texts, rule)
    links = _compute_links(texts, unique_sketches, rule)
    roots = connected_components(links.select("copy_of", "root")).withColumnRenamed(
        "node", "copy_of"
    )
    link_counts = (
        links.groupBy("copy_of")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots, "copy_of", "left")
    )
    clusters = unique_sketches.select(
        "digest", F.col("doc_id").alias("copy_of"), "copies"
    ).join(link_counts, "copy_of", "left")
    return doc_digests.join(clusters, "digest", "left").select(
        "doc_id",
        F.coalesce("root", "copy_of", "doc_id").alias("class_id"),
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the minimum `doc_id` in each cluster and preserving all columns.

    For duplicate ids, keep the row whose text was used for clustering, breaking ties by the lowest row hash.
    """
    deduplicated = exclude_documents(
        docs,
        cluster_near_duplicates(docs, rule).filter(
            F.col("class_id") != F.col("doc_id")
        ),
    )
    duplicate_ids = materialise(
        docs.groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
        .filter(F.col("rows") > 1),
        "shared-ids",
    )
    if duplicate_ids.isEmpty():
        return deduplicated
    duplicate_rows = select_keyed_texts(
        keep_documents(deduplicated, duplicate_ids), F.struct("*").alias("row")
    )
    canonical_rows = duplicate_rows.groupBy("doc_id").agg(
        F.min_by("row", F.struct("text_hash", F.md5(F.to_json("row")))).alias("row")
    )
    return exclude_documents(deduplicated, duplicate_ids).union(
        canonical_rows.select("row.*")
    )
