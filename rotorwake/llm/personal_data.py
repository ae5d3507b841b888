"""Detection and redaction of personal data (PII) and the terms that could re-identify it, in pure Spark SQL.

Email addresses, IP addresses, card and phone numbers are the protected entities. Masking an entity is
not enough if a rare surname nearby still identifies it. Following Sánchez and Batet (2016), a
term t discloses the fraction PMI(c, t) / IC(c) of the information in an entity c. Probabilities are
relative document frequencies, and t co-occurs with c when it appears in the context window of c.

Every join is on pre-aggregated counts or on the few words around each entity.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwake.llm.corpus import (
    DOC_KEY,
    join_skewed_aggregates,
    select_keyed_texts,
    materialise,
)
from rotorwake.llm.spans import (
    split_into_chunks,
    find_spans,
    rewrite_documents,
    build_span_report,
)
from rotorwake.operators.skew import join_lookup

# Possessive quantifiers and anchored starts keep Java's regex matching linear and avoid stack overflows on very long runs.
ENTITY_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM_CHAR_PATTERN = r"[\p{L}\p{N}]"

# Before the shuffle, terms are prefiltered against a broadcast set of at most this many hash values.
_PREFILTER_SLOTS = 1 << 22
_CHUNK_CHARS = 8192


class DisclosureConfig(NamedTuple):
    """Thresholds for generalising or removing a term, as fractions of an entity's information content.

    In a document where a term co-occurs with the entity, no minimum support is required. In other
    documents it is only sanitised if it co-occurs with the entity in at least `min_contexts` distinct
    contexts, so that chance co-occurrences and duplicate pages do not affect unrelated texts.
    """

    generalise_at: float = 0.9
    remove_at: float = 0.99
    context_chars: int = 60
    min_contexts: int = 3


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (i % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda acc, value: acc + value) % 10 == 0


def _find_protected_entities(texts: DataFrame, context_chars: int) -> DataFrame:
    kind = F.col("kind")
    digits = F.regexp_replace("value", "[^0-9]", "")
    is_valid_ip = F.forall(
        F.split("value", r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )
    is_valid = (
        F.when(kind == "ip", is_valid_ip)
        .when(kind == "card", F.when(F.length(digits) <= 19, _passes_luhn(digits)))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )
    return find_spans(texts, ENTITY_PATTERNS, context_chars).filter(is_valid)


def _extract_surface_forms(text: Column) -> Column:
    """Extract the distinct alphanumeric tokens, preserving case. A term is a lowercased surface form."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"{TERM_CHAR_PATTERN}++"), 0)
    )


def _extract_context_forms(entities: DataFrame) -> DataFrame:
    """Extract the surface forms in and around each entity, with hashes of the entity and its context (`wording`)."""
    context = F.concat("before", "value", "after")
    normalised_number = F.when(
        F.col("kind").isin("card", "phone"), F.regexp_replace("value", "[^0-9]", "")
    )
    return entities.select(
        *DOC_KEY,
        F.xxhash64("kind", F.coalesce(normalised_number, F.lower("value"))).alias(
            "entity"
        ),
        F.xxhash64(context).alias("wording"),
        F.explode(_extract_surface_forms(context)).alias("form"),
    ).withColumn("term", F.lower("form"))


def _compute_disclosure_scores(
    texts: DataFrame, context_forms: DataFrame, rule: DisclosureConfig
) -> DataFrame:
    """Return (entity, term, disclosure, wordings) for the pairs that score at least `generalise_at`."""
    terms = F.array_distinct(
        F.transform(_extract_surface_forms(F.col("text")), lambda form: F.lower(form))
    )
    term_counts = (
        texts.select(F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    entity_counts = context_forms.groupBy("entity").agg(
        F.count_distinct(*DOC_KEY).alias("with_entity")
    )
    pair_counts = context_forms.groupBy("entity", "term").agg(
        F.count_distinct(*DOC_KEY).alias("with_both"),
        F.count_distinct("wording").alias("wordings"),
    )
    # Add one to the document count so an entity present in every document still has positive information content.
    information_content = F.ln((texts.count() + 1) / F.col("with_entity"))
    disclosure = 1 + F.ln(F.col("with_both") / F.col("with_term")) / information_content
    term_counts = term_counts.join(
        context_forms.select("term").distinct(), "term", "left_semi"
    )
    scored = join_skewed_aggregates(
        join_skewed_aggregates(pair_counts, entity_counts, "entity"),
        term_counts,
        "term",
    )
    scored = scored.select(
        "entity", "term", F.round(disclosure, 9).alias("disclosure"), "wordings"
    )
    return materialise(
        scored.filter(F.col("disclosure") >= rule.generalise_at), "disclosures"
    )


def _find_risky_forms(
    texts: DataFrame, entities: DataFrame, rule: DisclosureConfig
) -> DataFrame:
    """Return (DOC_KEY, form, disclosure) for the surface forms to sanitise in each document."""
    context_forms = _extract_context_forms(entities)
    disclosures = _compute_disclosure_scores(texts, context_forms, rule)
    max_disclosure = F.max("disclosure").alias("disclosure")
    global_terms = (
        disclosures.filter(F.col("wordings") >= rule.min_contexts)
        .groupBy("term")
        .agg(max_disclosure)
    )
    slot = F.pmod(F.xxhash64("term"), F.lit(_PREFILTER_SLOTS)).alias("slot")
    forms = texts.select(
        *DOC_KEY, F.explode(_extract_surface_forms(F.col("text"))).alias("form")
    ).withColumn("term", F.lower("form"))
    prefiltered = forms.select("*", slot).join(
        F.broadcast(global_terms.select(slot).distinct()), "slot", "left_semi"
    )
    global_matches = join_skewed_aggregates(prefiltered, global_terms, "term").select(
        *DOC_KEY, "form", "disclosure"
    )
    context_matches = context_forms.join(disclosures, ["entity", "term"]).select(
        *DOC_KEY, "form", "disclosure"
    )
    return materialise(
        context_matches.union(global_matches)
        .groupBy(*DOC_KEY, "form")
        .agg(max_disclosure),
        "risky-terms",
    )


def _locate_forms(texts: DataFrame, risky_forms: DataFrame) -> DataFrame:
    """Find the spans of each document's risky surface forms.

    Long texts are split into chunks, each searched only for the forms it contains. This avoids comparing
    every word with every name in a document that lists many names, such as a directory.
    """
    chunks = F.transform(
        split_into_chunks(
            F.col("text"), f"(?s).{{1,{_CHUNK_CHARS}}}+{TERM_CHAR_PATTERN}*+"
        ),
        lambda chunk: chunk.withField(
            "forms", F.array_intersect(_extract_surface_forms(chunk["text"]), "forms")
        ),
    )
    affected_texts = join_lookup(
        texts,
        risky_forms.groupBy(*DOC_KEY).agg(F.collect_list("form").alias("forms")),
        DOC_KEY,
    )
    candidate_chunks = affected_texts.select(*DOC_KEY, F.inline(chunks)).filter(
        F.size("forms") > 0
    )
    pattern = F.concat(
        F.lit(f"(?<!{TERM_CHAR_PATTERN})(?:"),
        F.array_join("forms", "|"),
        F.lit(f")(?!{TERM_CHAR_PATTERN})"),
    )
    return find_spans(candidate_chunks, {"term": pattern}).join(
        risky_forms.withColumnRenamed("form", "value"), [*DOC_KEY, "value"]
    )


def find_personal_data(
    docs: DataFrame, rule: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return one row per span to sanitise, with the `find_spans` columns plus `disclosure` and `replacement`.

    Entity kinds are email, ip (octets up to 255), card (12 to 19 digits that pass the Luhn
    check) and phone (9 to 15 digits). A match that fails validation is dropped without a retry.
    Entities are generalised to their kind, as in `[email]`. Risky terms outside these spans have
    the kind term and are either generalised to `[name]`, `[number]` or `[word]`, or removed.
    Both thresholds are inclusive.

    Null and empty texts have no spans, and duplicate rows do not produce duplicate spans.
    """
    texts = select_keyed_texts(docs)
    entities = materialise(
        _find_protected_entities(texts, rule.context_chars), "entities"
    )
    terms = _locate_forms(texts, _find_risky_forms(texts, entities, rule))
    spans = (
        entities.drop("before", "after")
        .withColumn("disclosure", F.lit(1.0))
        .unionByName(terms)
    )

    is_term = F.col("kind") == "term"
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", is_term)
    spans = spans.withColumn(
        "masked_until",
        F.max(F.when(is_term, 0).otherwise(F.col("end"))).over(doc_window),
    )
    replacement = (
        F.when(~is_term, F.format_string("[%s]", "kind"))
        .when(F.col("disclosure") >= rule.remove_at, "")
        .when(F.col("value").rlike(r"\A\p{N}"), "[number]")
        .when(F.col("value").rlike(r"\A\p{Lu}"), "[name]")
        .otherwise("[word]")
    )
    spans_to_replace = spans.filter(~is_term | (F.col("end") > F.col("masked_until")))
    return spans_to_replace.drop("masked_until").withColumn("replacement", replacement)


def report_personal_data(
    docs: DataFrame, rule: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Run `build_span_report` on the `find_personal_data` spans, adding counts of generalised and removed terms."""
    is_removed = F.col("replacement") == ""
    is_generalised = (F.col("kind") == "term") & ~is_removed
    spans = find_personal_data(docs, rule)
    return build_span_report(
        docs,
        spans,
        list(ENTITY_PATTERNS),
        n_generalised=is_generalised,
        n_removed=is_removed,
    )


def sanitise(docs: DataFrame, rule: DisclosureConfig = DisclosureConfig()) -> DataFrame:
    """Replace every span that `find_personal_data` finds in `docs`. Other texts, including nulls, are unchanged."""
    return rewrite_documents(docs, find_personal_data(docs, rule), F.col("replacement"))
