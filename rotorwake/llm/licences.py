"""Licence notice detection in pure Spark SQL, using a positional index of each template's rarest words.

Each template word is weighted by its inverse document frequency (IDF) in the corpus. Only the
highest-IDF words of a template are indexed: just enough that a passage without any of them cannot
reach the minimum score. Where a document contains an indexed word, the template's other words are
matched against the document at their relative positions, and its key phrases are verified there.

Texts are read and tokenised once and never shuffled. The broadcast index size depends only on the templates.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwake.functions.evaluation import eval_once
from rotorwake.llm.corpus import DOC_KEY, select_keyed_texts, bind_once, materialise
from rotorwake.sources.tables import literal_table

WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
MAX_TEMPLATE_WORDS = 20_000

# Phrases that assign a label wherever their words appear consecutively.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_INDEX_SCHEMA = "word STRING, offset INT, label STRING, notice ARRAY<STRING>, weights ARRAY<DOUBLE>, key_phrases ARRAY<STRING>"
_SLACK_WORDS = 3
_BLOCK_WORDS = 512
_OOV_TOKEN = "-"


class LicenceTemplate(NamedTuple):
    """The text of a licence notice and the key phrases that a passage must contain to match it."""

    label: str
    notice: str
    key_phrases: tuple[str, ...]


def _build_gnu_templates(label: str, name: str, version: str) -> list[LicenceTemplate]:
    key_phrases = (name, f"version {version}")
    long_notice = f"under the terms of the {name} as published by the Free Software Foundation, either version {version}"
    return [
        LicenceTemplate(
            label, f"licensed under the {name}, version {version}", key_phrases
        ),
        LicenceTemplate(label, long_notice, key_phrases),
    ]


def _build_creative_commons_templates(code: str, name: str) -> list[LicenceTemplate]:
    label = f"cc-{code.lower()}-4.0"
    return [
        LicenceTemplate(label, f"licensed under CC {code} 4.0", (f"CC {code} 4.0",)),
        LicenceTemplate(
            label,
            f"Creative Commons {name} 4.0 International License",
            (f"Commons {name} 4.0",),
        ),
    ]


# Standard notices of widely used public licences.
TEMPLATES = (
    LicenceTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ("source and binary forms", "are permitted"),
    ),
    LicenceTemplate("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ("for any purpose", "with or without fee"),
    ),
    LicenceTemplate("mit", "released under the MIT License", ("MIT License",)),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("hereby granted", "free of charge"),
    ),
    LicenceTemplate(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public", "2.0"),
    ),
    LicenceTemplate(
        "unlicense",
        "free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    *_build_gnu_templates("agpl-3.0", "GNU Affero General Public License", "3"),
    *_build_gnu_templates("gpl-2.0", "GNU General Public License", "2"),
    *_build_gnu_templates("gpl-3.0", "GNU General Public License", "3"),
    *_build_gnu_templates("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_templates("lgpl-3.0", "GNU Lesser General Public License", "3"),
    *_build_creative_commons_templates("BY", "Attribution"),
    *_build_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
)


def _tokenise_template(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


def _lowercase_text(vocabulary: Sequence[str]) -> Column:
    """Lowercase the text so that `vocabulary` words match exactly as they would with ASCII-only lowercasing.

    `translate` costs ten times as much as `lower`. The two are equivalent for ASCII words, except that
    `lower` maps the Kelvin sign to k. The collation makes the result independent of the system locale.
    """
    translated = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    if not all(word.isascii() for word in vocabulary):
        return translated
    lowered = F.collate(F.lower(F.collate("text", "UNICODE")), "UTF8_BINARY")
    return F.when(F.col("text").contains("\N{KELVIN SIGN}"), translated).otherwise(
        lowered
    )


def _split(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Tokenise each document into `words` and list the vocabulary words it contains in `held`."""
    words = F.regexp_extract_all(_lowercase_text(vocabulary), F.lit(WORD_PATTERN), 0)
    tokenised = select_keyed_texts(docs).select(
        *DOC_KEY, eval_once(words).alias("words")
    )
    return tokenised.withColumn(
        "held", eval_once(F.array_intersect("words", F.lit(vocabulary)))
    )


def _contains_all_words(words: Column) -> Column:
    return F.forall(words, lambda word: F.array_contains("held", word))


def _summarise_documents(
    docs: DataFrame, templates: Sequence[LicenceTemplate]
) -> DataFrame:
    """Reduce each document to the scan's inputs: `n_words`, base phrase positions (`places`), `held` and `outline`.

    The outline is the document's words with out-of-vocabulary words replaced by `_OOV_TOKEN`. It is null
    unless the document contains every word of some template's key phrases, since it cannot match otherwise.
    """
    key_phrase_words = [
        _tokenise_template(" ".join(template.key_phrases)) for template in templates
    ]
    search_texts = [*BASE_PHRASES, *(template.notice for template in templates)]
    vocabulary = sorted(
        set().union(*key_phrase_words, *map(_tokenise_template, search_texts))
    )
    is_candidate = F.exists(
        F.lit(key_phrase_words).cast("array<array<string>>"), _contains_all_words
    )
    outline = F.transform(
        "words", lambda word: F.when(word.isin(vocabulary), word).otherwise(_OOV_TOKEN)
    )
    return _split(docs, vocabulary).select(
        *DOC_KEY,
        F.size("words").alias("n_words"),
        F.concat(
            *(
                _find_phrase_positions(F.col("words"), *entry)
                for entry in BASE_PHRASES.items()
            )
        ).alias("places"),
        "held",
        F.when(is_candidate, F.array_join(outline, " ")).alias("outline"),
    )


def _compute_idf(summaries: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute each word's IDF. An empty-string sentinel appended to every document gives the document count."""
    doc_freqs = dict(
        summaries.select(F.explode(F.array_append("held", "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log1p((doc_freqs.get("", 0) + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_postings(
    template: LicenceTemplate, idf: Mapping[str, float], min_score: float
) -> list[tuple]:
    """Build index rows for the template's rarest words until the remaining weight falls below `min_score`."""
    words = _tokenise_template(template.notice)
    total_idf = sum(idf[word] for word in words)
    weights = [idf[word] / total_idf for word in words]
    phrases = [
        f" {' '.join(_tokenise_template(phrase))} " for phrase in template.key_phrases
    ]
    postings, remaining_weight = [], 1.0
    for offset in sorted(range(len(words)), key=lambda i: -weights[i]):
        if round(remaining_weight, 6) < min_score:
            break
        postings.append(
            (words[offset], offset, template.label, words, weights, phrases)
        )
        remaining_weight -= weights[offset]
    return postings


def _find_rare_word_contexts(
    docs: DataFrame, rare_words: list[str], radius: int
) -> DataFrame:
    """Return each occurrence of an indexed `word` with a `context` window of `radius` words on either side.

    Documents are first split into overlapping blocks, so no row holds all the contexts of a long document.
    """

    def find_candidate_blocks(padded: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size("words") + 1, F.lit(_BLOCK_WORDS))
        blocks = F.transform(
            starts, lambda start: F.slice(padded, start, _BLOCK_WORDS + 2 * radius)
        )
        return F.filter(
            blocks, lambda block: F.arrays_overlap(block, F.lit(rare_words))
        )

    padding = F.array_repeat(F.lit(""), radius)
    blocks = F.explode(
        bind_once(F.concat(padding, "words", padding), find_candidate_blocks)
    ).alias("block")
    contexts = F.transform(
        F.slice("block", radius + 1, F.size("block") - 2 * radius),
        lambda word, i: F.when(
            word.isin(rare_words), F.slice("block", i + 1, 2 * radius + 1)
        ),
    )
    occurrences = docs.select(*DOC_KEY, blocks).select(
        *DOC_KEY, F.explode(F.array_compact(contexts)).alias("context")
    )
    return occurrences.withColumn("word", F.col("context")[radius])


def _match_templates(
    summaries: DataFrame, templates: Sequence[LicenceTemplate], min_score: float
) -> DataFrame:
    """Return the matched labels (`found`) and best `score` for each document that contains a notice."""
    notices = [_tokenise_template(template.notice) for template in templates]
    idf = _compute_idf(
        summaries, sorted({word for notice in notices for word in notice})
    )
    postings = [
        row
        for template in templates
        for row in _build_postings(template, idf, min_score)
    ]
    radius = max(map(len, notices)) + _SLACK_WORDS
    candidates = summaries.filter("outline IS NOT NULL").select(
        *DOC_KEY, eval_once(F.split("outline", " ")).alias("words")
    )
    occurrences = _find_rare_word_contexts(
        candidates, sorted({row[0] for row in postings}), radius
    )
    hits = occurrences.join(
        F.broadcast(literal_table(summaries.sparkSession, postings, _INDEX_SCHEMA)),
        "word",
    )

    start = radius - F.col("offset")
    matched_weights = F.filter(
        "weights", lambda _, i: F.get("context", start + i) == F.col("notice")[i]
    )
    score = F.round(
        F.aggregate(matched_weights, F.lit(0.0), lambda acc, weight: acc + weight), 6
    )
    passage = F.slice(
        "context", start - _SLACK_WORDS + 1, F.size("notice") + 2 * _SLACK_WORDS
    )
    has_key_phrases = bind_once(
        F.concat(F.lit(" "), F.array_join(passage, " "), F.lit(" ")),
        lambda text: F.forall("key_phrases", lambda phrase: text.contains(phrase)),
    )
    matches = hits.filter((score >= min_score) & has_key_phrases).select(
        *DOC_KEY, "label", score.alias("score")
    )
    return matches.groupBy(*DOC_KEY).agg(
        F.collect_set("label").alias("found"), F.max("score").alias("score")
    )


def _find_phrase_positions(words: Column, phrase: str, label: str) -> Column:
    """Return an array with a (start, label) struct for each occurrence of the phrase in `words`."""
    phrase_words = phrase.split()

    def match_at(word: Column, i: Column) -> Column:
        is_match = (word == phrase_words[0]) & (
            F.slice(words, i + 1, len(phrase_words)) == F.lit(phrase_words)
        )
        return F.when(is_match, F.struct(i.alias("start"), F.lit(label).alias("label")))

    return F.when(
        _contains_all_words(F.lit(phrase_words)),
        F.array_compact(F.transform(words, match_at)),
    ).otherwise(F.array())


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    min_score: float = 0.5,
) -> DataFrame:
    """Detect the licences referenced in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.

    - `n_base`, `first_word`, `last_word`: the number of `BASE_PHRASES` matches, and the zero-based
      word offsets at which the first and last start. Both offsets are null if there is no match.
    - `base_labels`: the labels of those phrases. `labels` adds those of all matching templates,
      including ties. Both are deduplicated, sorted and comma-separated.
    - `score`: the highest fraction of a matching template's IDF weight found at the expected
      positions, or 0 if no template matches.

    A null or empty text has no words and empty labels. Duplicate rows are all counted and each gets an output row.
    """
    n_template_words = sum(
        len(_tokenise_template(template.notice)) for template in templates
    )
    if not 0 < min_score <= 1 or not 0 < n_template_words <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"min_score must lie in (0, 1], and the templates must have 1 to {MAX_TEMPLATE_WORDS} words"
        )
    summaries = materialise(_summarise_documents(docs, templates), "licences")
    candidates = summaries.filter("outline IS NOT NULL").join(
        _match_templates(summaries, templates, min_score), DOC_KEY, "left"
    )
    return candidates.unionByName(
        summaries.filter("outline IS NULL"), allowMissingColumns=True
    ).select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        _format_labels(F.col("places.label")).alias("base_labels"),
        _format_labels(F.concat("places.label", F.coalesce("found", F.array()))).alias(
            "labels"
        ),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
