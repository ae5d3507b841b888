"""Quality scoring with a k-nearest-neighbours (kNN) classifier in a latent semantic space.

Each text is represented as a TF-IDF vector of hashed tokens and token shape bigrams. A truncated
SVD of a bounded labelled sample defines the latent space. The training vectors are broadcast, and
each batch of documents is compared with all of them by exact cosine similarity.
Scoring needs no shuffle and uses only the text.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwake.llm.corpus import WORD_OR_PUNCTUATION_PATTERN, select_keyed_texts
from rotorwake.llm.tokens import (
    flatten_tokens,
    hash_strings,
    split_batches,
    value_lengths,
)

_TOKEN_SHAPE_PREDICATES = (
    "utf8_is_lower",
    "utf8_is_title",
    "utf8_is_upper",
    "utf8_is_numeric",
    "utf8_is_alnum",
)
_PUNCTUATION, _ECHO, _N_SHAPES = range(
    len(_TOKEN_SHAPE_PREDICATES), len(_TOKEN_SHAPE_PREDICATES) + 3
)
_BLOCK_TOKENS = 1 << 18
_BLOCK_ROWS = 256
_POWER_ITERATIONS = 4


class KnnConfig(NamedTuple):
    """Hyperparameters for the kNN model.

    Fitting holds `max_examples` * `terms` float32 values on the driver, 64 MB by default.
    The broadcast holds (`max_examples` + `terms`) * `dimensions` float64 values, 4 MB by default.
    """

    max_examples: int = 4096
    terms: int = 4096
    dimensions: int = 32
    neighbours: int = 7


class KnnModel(NamedTuple):
    """A fitted model: IDF weights, the latent space projection, and the labelled unit-length training vectors."""

    idf: np.ndarray
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int


def _count_terms(token_lists: pa.Array, terms: int) -> np.ndarray:
    """Build a term count matrix with one row per text: token shape bigrams first, then hashed tokens.

    A token equal to the previous one gets a dedicated shape, as a bag of words cannot capture consecutive repeats.
    """
    tokens = flatten_tokens(token_lists)
    masks = [
        pc.call_function(name, [tokens.vocabulary]).to_numpy(zero_copy_only=False)
        for name in _TOKEN_SHAPE_PREDICATES
    ]
    shapes = np.select(masks, range(len(masks)), _PUNCTUATION)[tokens.codes]
    same_text = tokens.rows[1:] == tokens.rows[:-1]
    shapes[1:][same_text & (tokens.codes[1:] == tokens.codes[:-1])] = _ECHO
    shape_indices = (tokens.rows[1:] * terms + shapes[:-1] * _N_SHAPES + shapes[1:])[
        same_text
    ]
    columns = _N_SHAPES**2 + (
        hash_strings(tokens.vocabulary) % np.uint64(terms - _N_SHAPES**2)
    ).astype(np.int64)
    flat_indices = np.concatenate(
        [shape_indices, tokens.rows * terms + columns[tokens.codes]]
    )
    return np.bincount(flat_indices, minlength=len(token_lists) * terms).reshape(
        len(token_lists), terms
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, in place. Zero rows stay zero."""
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[
        :, None
    ]
    return vectors


def _compute_svd_components(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using seeded subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], 2 * dimensions), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = matrix.T @ np.linalg.qr(matrix @ basis)[0]
    return np.linalg.svd(basis, full_matrices=False)[0][:, :dimensions]


def _tokenise(texts: DataFrame, *columns: str) -> DataFrame:
    return texts.select(
        *columns,
        F.regexp_extract_all("text", F.lit(WORD_OR_PUNCTUATION_PATTERN), 0).alias(
            "tokens"
        )
    )


def _compute_sparse_counts(
    batches: Iterable[pa.RecordBatch], terms: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "tokens", _BLOCK_TOKENS, _BLOCK_ROWS):
        counts = _count_terms(batch["tokens"], terms)
        columns = pa.array(
            [np.flatnonzero(row) for row in counts], pa.list_(pa.int32())
        )
        values = pa.array([row[row > 0] for row in counts], pa.list_(pa.int32()))
        yield batch.drop_columns("tokens").append_column(
            "terms", columns
        ).append_column("counts", values)


def fit_knn_model(
    docs: DataFrame, labels: DataFrame, config: KnnConfig = KnnConfig()
) -> KnnModel:
    """Fit a model on `labels` (doc_id, quality of 0 or 1), sampling the `max_examples` ids with the lowest hashes.

    Null labels and labels without a matching document are ignored. Multiple labels for one id are averaged.
    """
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    train_labels = (
        mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(config.max_examples)
    )
    examples = _tokenise(
        select_keyed_texts(docs).join(F.broadcast(train_labels), "doc_id"),
        "doc_id",
        "label",
    ).mapInArrow(
        partial(_compute_sparse_counts, terms=config.terms),
        "doc_id LONG, label DOUBLE, terms ARRAY<INT>, counts ARRAY<INT>",
    )
    deduplicated = examples.groupBy("doc_id").agg(
        F.max(F.struct("label", "terms", "counts")).alias("example")
    )
    sample = deduplicated.select("doc_id", "example.*").toArrow().sort_by("doc_id")

    terms = sample["terms"].combine_chunks()
    counts = sample["counts"].combine_chunks()
    columns = terms.flatten().to_numpy()
    idf = 1 + np.log(
        (1 + len(sample)) / (1 + np.bincount(columns, minlength=config.terms))
    )
    tfidf = np.zeros((len(sample), config.terms), np.float32)
    rows = np.repeat(np.arange(len(sample)), value_lengths(terms))
    tfidf[rows, columns] = np.sqrt(counts.flatten().to_numpy()) * idf[columns]
    components = _compute_svd_components(_l2_normalise(tfidf), config.dimensions)
    vectors = _l2_normalise((tfidf @ components).astype(np.float64))
    return KnnModel(
        idf,
        components.astype(np.float64),
        vectors,
        sample["label"].to_numpy(),
        config.neighbours,
    )


def _predict_scores(token_lists: pa.Array, model: KnnModel) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(token_lists), 0.5)
    vectors = _l2_normalise(
        (np.sqrt(_count_terms(token_lists, len(model.idf))) * model.idf)
        @ model.projection
    )
    # Round so that identical examples tie regardless of the floating-point summation order.
    similarities = (vectors @ model.examples.T).round(9)
    cutoff_index = max(len(model.labels) - model.neighbours, 0)
    cutoff = np.maximum(
        np.partition(similarities, cutoff_index, axis=1)[:, [cutoff_index]], 0
    )
    weights = np.where(similarities >= cutoff, similarities, 0)
    total = weights.sum(axis=1)
    return np.divide(
        weights @ model.labels,
        total,
        out=np.full(len(token_lists), model.labels.mean()),
        where=total > 0,
    )


def _score_batches(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    model = KnnModel(*shared.value)
    for batch in split_batches(batches, "tokens", _BLOCK_TOKENS, _BLOCK_ROWS):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": _predict_scores(batch["tokens"], model).round(6),
            }
        )


def score_with_knn(docs: DataFrame, model: KnnModel) -> DataFrame:
    """Return (doc_id, score, predicted), scoring by the similarity-weighted mean label of the nearest neighbours.

    All examples tied with the k-th neighbour are included. `predicted` is 1 if the score is at least
    0.5. A text similar to no example, such as a null or empty one, gets the mean training label; a
    model without examples returns 0.5. Identical texts get equal scores, and duplicate rows are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    tokenised = _tokenise(select_keyed_texts(docs), "doc_id")
    scores = tokenised.mapInArrow(
        partial(_score_batches, shared=broadcast_model), "doc_id LONG, score DOUBLE"
    )
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
