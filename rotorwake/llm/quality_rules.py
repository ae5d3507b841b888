"""Quality filtering with heuristic rules and a hashed n-gram likelihood ratio, in pure Spark SQL.

Unigrams and bigrams of words and punctuation are hashed into a fixed number of buckets. One
multinomial over the buckets is estimated from trusted texts and one from the whole raw corpus (Xie
et al., 2023). A text's score is the mean log ratio of the two over its n-grams: near zero where the
distributions agree, and clearly negative if many of its n-grams are underrepresented in trusted texts.

Texts are never shuffled. Each task emits at most one count per bucket and one row per document.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwake.functions.evaluation import eval_once
from rotorwake.llm.corpus import (
    DOC_KEY,
    WORD_OR_PUNCTUATION_PATTERN,
    select_keyed_texts,
    bind_once,
    materialise,
    exclude_documents,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
MAX_BUCKETS = 1 << 22

# Store weights as integer millionths so that sums do not depend on aggregation order.
_WEIGHT_UNIT = 1e-6


class QualityConfig(NamedTuple):
    """Quality filter settings. `min_score` is in nats per n-gram; `smoothing` is a pseudocount per bucket."""

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    min_score: float = -0.4
    buckets: int = 1 << 16
    smoothing: float = 1.0


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _hash_windows(words: Column, width: int) -> Column:
    """Compute a 64-bit hash of each window of `width` words by recursively combining two half-width windows."""
    if width == 1:
        return words
    shift = width // 2

    def combine_halves(halves: Column) -> Column:
        right_halves = F.slice(halves, shift + 1, F.size(halves))
        return F.transform(
            right_halves, lambda right_half, i: F.xxhash64(halves[i], right_half)
        )

    return bind_once(_hash_windows(words, width - shift), combine_halves)


def _count_repeated_ngram_words(words: Column, width: int) -> Column:
    """Count the words covered by any n-gram of `width` words that occurs more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def equals_neighbour(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, i - 1)["window"],
                F.get(sorted_windows, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, equals_neighbour)["start"])

    def count_covered(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(F.lit(width), F.get(starts, i + 1) - start)
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(windows: Column) -> Column:
        indexed = F.transform(
            windows,
            lambda window, i: F.struct(window.alias("window"), i.alias("start")),
        )
        has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_repeats,
            bind_once(
                bind_once(F.sort_array(indexed), find_duplicate_starts), count_covered
            ),
        ).otherwise(0)

    return bind_once(_hash_windows(words, width), count_repeated_words)


def _compute_quality_metrics(texts: DataFrame, config: QualityConfig) -> DataFrame:
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": _count_duplicate_lines(F.col("text")),
        "n_repeat_words": _count_repeated_ngram_words(
            F.col("words"), config.window_words
        ),
    }
    tokenised = texts.select(
        *DOC_KEY,
        "text",
        eval_once(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)).alias("words"),
    )
    metrics_struct = F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    return tokenised.select(
        *DOC_KEY, eval_once(metrics_struct).alias("measures")
    ).select(*DOC_KEY, "measures.*")


def _hash_ngrams_to_buckets(texts: DataFrame, n_buckets: int) -> DataFrame:
    """Return one row per unigram and bigram with its `bucket`. The last token is paired with an end-of-text marker.

    Bigrams of two identical tokens share one bucket, since each alone is too rare to signal token repetition.
    """
    tokenised = texts.select(
        *DOC_KEY,
        eval_once(
            F.regexp_extract_all("text", F.lit(WORD_OR_PUNCTUATION_PATTERN), 0)
        ).alias("tokens"),
    )
    adjacent_tokens = F.arrays_zip("tokens", F.slice("tokens", 2, F.size("tokens")))
    pairs = tokenised.select(
        *DOC_KEY, F.inline(adjacent_tokens).alias("token", "next_token")
    )
    bigram_hash = F.xxhash64("token", F.coalesce("next_token", F.lit(" ")))
    hashes = [
        F.xxhash64("token"),
        F.when(F.col("token") == F.col("next_token"), 0).otherwise(bigram_hash),
    ]
    return pairs.select(
        *DOC_KEY,
        F.explode(
            F.array(*(F.pmod(value, F.lit(n_buckets)) for value in hashes))
        ).alias("bucket"),
    )


def compute_log_ratios(
    docs: DataFrame, trusted: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return at most `config.buckets` rows of (bucket, weight), where weight is ln(p_trusted / p_raw) in millionths.

    Both multinomials are smoothed with the same proportion of the uniform distribution, so a bucket
    with few observations has a weight near zero, regardless of the relative corpus sizes.
    """
    if not 0 < config.buckets <= MAX_BUCKETS or config.smoothing <= 0:
        raise ValueError(
            f"buckets must lie between 1 and {MAX_BUCKETS}, and smoothing must be positive"
        )
    raw_counts, target_counts = (
        _hash_ngrams_to_buckets(select_keyed_texts(corpus), config.buckets)
        .groupBy("bucket")
        .agg(F.count("*").alias(name))
        for name, corpus in (("raw", docs), ("target", trusted))
    )
    counts = materialise(
        raw_counts.join(target_counts, "bucket", "full").fillna(0), "gram-counts"
    )
    raw_total, target_total = counts.agg(F.sum("raw"), F.sum("target")).first()
    expected = F.col("raw") * (target_total / raw_total if raw_total else 0.0)
    ratio = (F.col("target") + config.smoothing) / (expected + config.smoothing)
    return counts.select(
        "bucket", F.round(F.ln(ratio) / _WEIGHT_UNIT).cast("long").alias("weight")
    )


def evaluate_quality(
    docs: DataFrame, trusted: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return each document's quality metrics and filter result, using `trusted` as the reference corpus.

    - `n_words`, `word_chars`: number of words (split on ASCII whitespace) and their total code points.
    - `n_symbols`: number of characters in `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a repeated n-gram, including its first occurrence.
    - `base_failed`: the text has too few words or too high a proportion of repeated words.
    - `kept`: not `base_failed`, and `score` is greater than or equal to `min_score`.

    A null or empty text gets zero metrics and a zero score, and fails the minimum word count. Without
    trusted texts every score is zero, so only the heuristic rules apply. Duplicate rows all contribute
    to the counts and are preserved in the output.
    """
    texts = select_keyed_texts(docs)
    weighted = _hash_ngrams_to_buckets(texts, config.buckets).join(
        F.broadcast(compute_log_ratios(docs, trusted, config)), "bucket"
    )
    scores = weighted.groupBy(*DOC_KEY).agg(
        (F.sum("weight") / F.count("*") * _WEIGHT_UNIT).alias("score")
    )
    metrics = _compute_quality_metrics(texts, config)
    score = F.coalesce("score", F.lit(0.0))
    is_repetitive = 100 * F.col("n_repeat_words") > config.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < config.min_words) | is_repetitive
    return metrics.join(scores, DOC_KEY, "left").select(
        *metrics.drop("text_hash").columns,
        base_failed.alias("base_failed"),
        (~base_failed & (score >= config.min_score)).alias("kept"),
        score.alias("score"),
    )


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return `docs` without the ids that `evaluate_quality` rejects."""
    return exclude_documents(
        docs, evaluate_quality(docs, trusted, config).filter(~F.col("kept"))
    )
