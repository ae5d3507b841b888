"""Detect benchmark questions in training documents, even with their numbers, names or units changed.

Documents and questions are canonicalised the same way: numbers, units and capitalised words become
typed slots, and other words are lowercased. Sliding windows over these templates are hashed and joined.
Matches at the same alignment must fill their slots consistently: if a question names the same person
twice, so must the document. Windows are also hashed without slots, so a verbatim copy is detected even
if its case differs or it is mostly numbers.

A fixed-size bitmap filters out nearly all corpus windows before the shuffle. The subsequent join
is exact, so there is no limit on benchmark size.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwake.llm.corpus import (
    DOC_KEY,
    select_keyed_texts,
    bind_once,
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

# Matches a number with its separators, a word, or a currency or percent sign.
TOKEN_PATTERN = r"\p{L}++|\p{N}++(?:[.,]\p{N}++)*+|[\p{Sc}%]"

# English number words, and units that commonly vary in word problems.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
UNIT_SIGNS = "$ € £ ¥ % percent mm cm km ft feet foot inch inches mg kg lb lbs oz ml mph kph".split()
UNIT_NOUNS = """cent dollar euro pound millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard
    mile gram kilogram ounce ton liter litre cup pint gallon second minute hour day week month year degree""".split()
UNITS = [*UNIT_SIGNS, *UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS)]

_LITERAL, _NUMBER, _UNIT, _NAME = range(4)
_ITEM_COLUMNS = ["item_id", "item_hash", "item_tokens"]
_BATCH_TOKENS = 1 << 18
_WINDOW_SCHEMA = "doc_id LONG, text_hash INT, n_tokens LONG, position LONG, template LONG, slots ARRAY<LONG>, fillers ARRAY<LONG>"


class ContaminationConfig(NamedTuple):
    """Thresholds for deciding whether a document contains a benchmark question.

    Windows have `window` tokens, at most half of them slots; a shorter question with at least
    `min_window` tokens forms a single window. Matches must cover `min_coverage` of the question or
    `min_tokens` of its tokens. Consistency is the number of distinct slot values, on the side that
    has fewer, divided by the number of distinct value pairs; 1 means a one-to-one mapping. The bitmap
    size `sieve_bits` only affects performance and should be roughly ten or more times the number of
    benchmark windows.
    """

    window: int = 8
    min_window: int = 5
    min_coverage: float = 0.5
    min_tokens: int = 13
    min_consistency: float = 0.8
    sieve_bits: int = 1 << 26


def _classify_slots(vocabulary: pa.Array, lowercased: pa.Array) -> np.ndarray:
    starts_with_digit = pc.utf8_is_numeric(pc.utf8_slice_codeunits(lowercased, 0, 1))
    is_number = pc.or_(starts_with_digit, pc.is_in(lowercased, pa.array(NUMBER_WORDS)))
    masks = [
        is_number,
        pc.is_in(lowercased, pa.array(UNITS)),
        pc.utf8_is_title(vocabulary),
    ]
    return np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks],
        [_NUMBER, _UNIT, _NAME],
        _LITERAL,
    )


def _compute_template_hashes(
    token_hashes: np.ndarray, slots: np.ndarray, window_size: int
) -> np.ndarray:
    """Hash each sliding window of `window_size` tokens, replacing slot tokens with their slot type."""
    canonical = np.where(slots == _LITERAL, token_hashes, slots.astype(np.uint64))
    hashes = np.full(
        max(len(token_hashes) - window_size + 1, 0), window_size << 32, np.uint64
    )
    for offset in range(window_size):
        hashes = fold(hashes, canonical[offset : offset + len(hashes)])
    return (hashes >> np.uint64(1)).view(np.int64)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], np.int32), matrix.ravel()
    )


def _generate_window_batches(
    batches: Iterable[pa.RecordBatch], sizes: Sequence[int], sieve: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "tokens", _BATCH_TOKENS):
        tokens = flatten_tokens(batch["tokens"])
        lowercased = pc.utf8_lower(tokens.vocabulary)
        token_hashes = hash_strings(lowercased)[tokens.codes]
        typed_slots = _classify_slots(tokens.vocabulary, lowercased)[tokens.codes]
        doc_offsets = lengths_to_offsets(tokens.lengths)
        for size in sizes:
            window_starts = concat_ranges(
                doc_offsets, np.maximum(tokens.lengths - size + 1, 0)
            )
            for slots in (np.full_like(typed_slots, _LITERAL), typed_slots):
                template_hashes = _compute_template_hashes(token_hashes, slots, size)
                candidate_starts = window_starts
                if sieve is not None:
                    bit_indices = template_hashes[window_starts] % (
                        8 * len(sieve.value)
                    )
                    candidate_starts = window_starts[
                        sieve.value[bit_indices >> 3] >> (bit_indices & 7) & 1 == 1
                    ]
                positions = candidate_starts[:, None] + np.arange(size)
                if slots is typed_slots:
                    slot_counts = (slots[positions] != _LITERAL).sum(axis=1)
                    positions = positions[(slot_counts > 0) & (2 * slot_counts <= size)]
                row_indices = tokens.rows[positions[:, 0]]
                yield pa.record_batch(
                    {
                        **{name: batch[name].take(row_indices) for name in DOC_KEY},
                        "n_tokens": tokens.lengths[row_indices],
                        "position": positions[:, 0] - doc_offsets[row_indices],
                        "template": template_hashes[positions[:, 0]],
                        "slots": _matrix_to_list_array(slots[positions]),
                        "fillers": _matrix_to_list_array(
                            np.where(
                                slots[positions] == _LITERAL,
                                0,
                                token_hashes[positions].view(np.int64),
                            )
                        ),
                    }
                )


def _build_template_windows(
    docs: DataFrame, sizes: Sequence[int], sieve: Broadcast | None = None
) -> DataFrame:
    tokens = select_keyed_texts(docs).select(
        *DOC_KEY, F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0).alias("tokens")
    )
    return tokens.mapInArrow(
        partial(_generate_window_batches, sizes=sizes, sieve=sieve), _WINDOW_SCHEMA
    )


def _build_question_windows(
    benchmark: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    questions = benchmark.select(F.col("item_id").alias("doc_id"), "text")
    windows = _build_template_windows(
        questions, range(min(rule.min_window, rule.window), rule.window + 1)
    )
    longest = windows.filter(
        F.size("slots") == F.least("n_tokens", F.lit(rule.window))
    ).distinct()
    return materialise(
        longest.toDF(
            *_ITEM_COLUMNS, "item_position", "template", "item_slots", "item_fillers"
        ),
        "questions",
    )


def _broadcast_template_bitmap(questions: DataFrame, num_bits: int) -> Broadcast:
    """Broadcast a bitmap of benchmark template hashes. It is aggregated in Spark, collecting at most `num_bits / 64` rows."""
    bitmap = np.zeros(max(num_bits // 64, 1), "<i8")
    bit_indices = questions.select(
        (F.col("template") % (64 * len(bitmap))).alias("bit")
    )
    masks = bit_indices.groupBy(F.shiftright("bit", 6).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, bit % 64)) AS mask")
    )
    mask_table = masks.toArrow()
    bitmap[mask_table["cell"].to_numpy()] = mask_table["mask"].to_numpy()
    return questions.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _is_consistent(slot_pairs: Column, min_consistency: float) -> Column:
    distinct_counts = [
        F.size(F.array_distinct(slot_pairs[field]))
        for field in ("item_fillers", "fillers")
    ]
    return (
        F.coalesce(
            F.try_divide(F.least(*distinct_counts), F.size(slot_pairs)), F.lit(1.0)
        )
        >= min_consistency
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per matching (document, question) pair: `DOC_KEY`, `item_id`, `coverage` and `reparameterised`.

    `benchmark` has `item_id` and `text`. `coverage` is the fraction of the question's tokens covered
    by matching windows; thresholds are inclusive. Windows with unchanged slot values always count,
    others only if their alignment is consistent. Questions with a null id or fewer than `min_window`
    tokens never match, nor do null or empty texts. Duplicate rows count once.
    """
    questions = _build_question_windows(benchmark, rule)
    sizes = sorted(
        size for (size,) in questions.select(F.size("item_slots")).distinct().collect()
    )
    matches = _build_template_windows(
        docs, sizes, _broadcast_template_bitmap(questions, rule.sieve_bits)
    ).join(questions, "template")

    slot_pairs = F.filter(
        F.arrays_zip("slots", "item_fillers", "fillers"),
        lambda token: token["slots"] != _LITERAL,
    )
    match = F.struct(
        F.col("item_position").alias("first"),
        (F.col("item_position") + F.size("slots") - 1).alias("last"),
        (F.col("fillers") != F.col("item_fillers")).alias("changed"),
        slot_pairs.alias("pairings"),
    )
    # The collected set is bounded: an alignment has at most two windows per question token.
    alignment_offset = (F.col("position") - F.col("item_position")).alias("shift")
    alignments = matches.groupBy(*DOC_KEY, *_ITEM_COLUMNS, alignment_offset).agg(
        F.collect_set(match).alias("matches")
    )
    valid_matches = bind_once(
        _is_consistent(
            F.array_distinct(F.flatten("matches.pairings")), rule.min_consistency
        ),
        lambda is_consistent: F.filter(
            "matches", lambda m: is_consistent | ~m["changed"]
        ),
    )
    covered_tokens = alignments.withColumn("matches", valid_matches).select(
        *DOC_KEY,
        *_ITEM_COLUMNS,
        F.array_max("matches.changed").alias("changed"),
        F.explode(
            F.array_distinct(
                F.flatten(
                    F.transform("matches", lambda m: F.sequence(m["first"], m["last"]))
                )
            )
        ),
    )
    match_stats = covered_tokens.groupBy(*DOC_KEY, *_ITEM_COLUMNS).agg(
        F.count_distinct("col").alias("n_covered"),
        F.max("changed").alias("reparameterised"),
    )
    coverage = F.col("n_covered") / F.col("item_tokens")
    contaminated = match_stats.filter(
        (coverage >= rule.min_coverage) | (F.col("n_covered") >= rule.min_tokens)
    )
    return materialise(
        contaminated.select(
            *DOC_KEY, "item_id", coverage.alias("coverage"), "reparameterised"
        ),
        "leaks",
    )


def report_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document with `contaminated`, `n_items` and its highest-coverage `find_contamination` match.

    Ties are broken by lowest `item_id`. A clean document has a null `item_id` and zero coverage.
    """
    best_match = F.min_by(
        F.struct("item_id", "coverage", "reparameterised"),
        F.struct(-F.col("coverage"), "item_id"),
    )
    summary = (
        find_contamination(docs, benchmark, rule)
        .groupBy(*DOC_KEY)
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    return (
        select_keyed_texts(docs)
        .join(summary, DOC_KEY, "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop all rows for any `doc_id` whose text contains a benchmark question."""
    return exclude_documents(docs, find_contamination(docs, benchmark, rule))
