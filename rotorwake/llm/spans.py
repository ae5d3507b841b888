"""Find and replace regex match spans in Spark SQL, in time linear in the text length."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwake.llm.corpus import DOC_KEY, select_keyed_texts, bind_once


def _extract_matches(kind: str, pattern: Column, context_chars: int) -> Column:
    """Return an array of the pattern's matches in `text`, each with its preceding gap length and optional context."""

    def trim_context(gap: Column, snippet: Column, partial_word_pattern: str) -> Column:
        return F.when(
            F.length(gap) > context_chars,
            F.regexp_replace(snippet, partial_word_pattern, ""),
        ).otherwise(gap)

    def build_match(value: Column, i: Column, gaps: Column) -> Column:
        fields = {"kind": F.lit(kind), "number": i, "value": value}
        fields |= {"gap_chars": F.length(gaps[i]), "gap_bytes": F.octet_length(gaps[i])}
        if context_chars:
            fields["before"] = trim_context(
                gaps[i], F.right(gaps[i], F.lit(context_chars + 1)), r"\A\S*"
            )
            fields["after"] = trim_context(
                gaps[i + 1], F.left(gaps[i + 1], F.lit(context_chars + 1)), r"\S*\z"
            )
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    def build_matches(values: Column) -> Column:
        matches = bind_once(
            F.split("text", pattern),
            lambda gaps: F.transform(values, lambda v, i: build_match(v, i, gaps)),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind_once(F.regexp_extract_all("text", pattern, 0), build_matches)


def split_into_chunks(text: Column, pattern: str) -> Column:
    """Split `text` into an array of (text, offset, byte_offset), one per match. The pattern must leave no gaps."""

    def compute_prefix_sums(sizes: Column) -> Column:
        return F.transform(
            sizes,
            lambda _, i: F.aggregate(
                F.slice(sizes, 1, i), F.lit(0), lambda acc, n: acc + n
            ),
        )

    def compute_offsets(
        chunks: Column, length_fn: Callable[[Column], Column]
    ) -> Column:
        return bind_once(F.transform(chunks, length_fn), compute_prefix_sums)

    chunks_with_offsets = bind_once(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda chunks: F.arrays_zip(
            chunks,
            compute_offsets(chunks, F.length),
            compute_offsets(chunks, F.octet_length),
        ),
    )
    return chunks_with_offsets.cast(
        "array<struct<text:string, offset:long, byte_offset:long>>"
    )


def find_spans(
    texts: DataFrame, patterns: Mapping[str, str | Column], context_chars: int = 0
) -> DataFrame:
    """Return one row per leftmost, non-overlapping match of each pattern in the output of `select_keyed_texts`.

    Rows contain `DOC_KEY`, `kind`, `value`, and the zero-based, end-exclusive span in code points
    (`start`, `end`) and bytes (`start_byte`, `end_byte`). If `context_chars` is set, `before` and `after`
    contain the whole words within that distance, up to the adjacent match of the same kind.
    `texts` may also contain rows from `split_into_chunks`, whose offsets are then added to the spans.

    Spark has no function for the offsets of all matches, so they are computed as a running sum of
    match and gap lengths. Only those small rows are shuffled.
    """
    match_array = F.concat(
        *(
            _extract_matches(kind, F.lit(pattern), context_chars)
            for kind, pattern in patterns.items()
        )
    )
    offsets = [
        F.col(name) if name in texts.columns else F.lit(0).alias(name)
        for name in ("offset", "byte_offset")
    ]
    matches = texts.select(*DOC_KEY, *offsets, F.inline(match_array)).distinct()
    running_window = (
        Window.partitionBy(*DOC_KEY, "offset", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    match_chars = F.length("value")
    match_bytes = F.octet_length("value")
    end = F.col("offset") + F.sum(F.col("gap_chars") + match_chars).over(running_window)
    end_byte = F.col("byte_offset") + F.sum(F.col("gap_bytes") + match_bytes).over(
        running_window
    )
    span_cols = {
        "start": end - match_chars,
        "end": end,
        "start_byte": end_byte - match_bytes,
        "end_byte": end_byte,
    }
    return matches.withColumns(span_cols).drop(
        "number", "offset", "byte_offset", "gap_chars", "gap_bytes"
    )


def merge_edits(edits: DataFrame) -> DataFrame:
    """Return an `edits` array of (start_byte, end_byte, replacement) per `DOC_KEY`, sorted by position.

    Overlapping or adjacent spans are merged and use the first span's replacement. If several start
    at the same offset, the longest comes first.
    """
    doc_window = Window.partitionBy(*DOC_KEY).orderBy(
        "start_byte", F.desc("end_byte"), "replacement"
    )
    prev_max_end = F.max("end_byte").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_edits = edits.withColumn(
        "opens", F.coalesce(F.col("start_byte") > prev_max_end, F.lit(True))
    )
    runs = flagged_edits.withColumn(
        "run", F.count_if("opens").over(doc_window)
    ).groupBy(*DOC_KEY, "run")
    edit = F.struct(
        F.min("start_byte").alias("start_byte"),
        F.max("end_byte").alias("end_byte"),
        F.max(F.when(F.col("opens"), F.col("replacement"))).alias("replacement"),
    )
    return (
        runs.agg(edit.alias("edit"))
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_list("edit")).alias("edits"))
    )


def apply_edits(text: Column, edits: Column) -> Column:
    """Apply `edits` from `merge_edits` to `text` and return bytes. A null `edits` leaves the text unchanged."""

    def rebuild_text(data: Column) -> Column:
        def get_gap_before(i: Column, end: Column) -> Column:
            start = F.coalesce(F.get(edits, i - 1)["end_byte"], F.lit(0))
            return F.substring(
                data, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        segments = F.transform(
            edits,
            lambda edit, i: F.concat(
                get_gap_before(i, edit["start_byte"]), edit["replacement"]
            ),
        )
        return F.concat(
            F.array_join(segments, ""), get_gap_before(F.size(edits), F.length(data))
        )

    return (
        F.when(edits.isNull(), text)
        .otherwise(bind_once(text.cast("binary"), rebuild_text))
        .cast("binary")
    )


def rewrite_documents(
    docs: DataFrame, spans: DataFrame, replacement: Column
) -> DataFrame:
    """Replace each span in `docs` with `replacement`. Update `n_chars` if present; other columns are unchanged."""
    edits = merge_edits(
        spans.select(
            *DOC_KEY, "start_byte", "end_byte", replacement.alias("replacement")
        )
    )
    joined = (
        select_keyed_texts(docs, F.struct("*").alias("document"))
        .drop("text")
        .join(edits, DOC_KEY, "left")
    )

    def with_text(text: Column) -> Column:
        document = F.col("document").withField("text", text)
        if "n_chars" in docs.columns:
            return document.withField(
                "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
            )
        return document

    edited = bind_once(
        apply_edits(F.make_valid_utf8("document.text"), F.col("edits")).cast("string"),
        with_text,
    )
    return joined.select(
        F.inline(
            F.array(
                F.when(F.col("edits").isNull(), F.col("document")).otherwise(edited)
            )
        )
    )


def build_span_report(
    docs: DataFrame, spans: DataFrame, base_kinds: Sequence[str], **extra_counts: Column
) -> DataFrame:
    """Return one row per document: `n_<kind>` for each base kind, `base_sha256`, `spans`, then `extra_counts`.

    `spans` is a comma-separated list of all spans as `kind:start:end`, sorted by start and then by
    kind: base kinds in the given order, followed by the others by name. `base_sha256` is the digest of
    that list for the base kinds only. `extra_counts` maps column names to predicates on the spans to count.
    """
    kind_ranks = F.create_map(
        *(F.lit(part) for rank, kind in enumerate(base_kinds) for part in (kind, rank))
    )
    rank = F.coalesce(
        F.try_element_at(kind_ranks, F.col("kind")), F.lit(len(base_kinds))
    )
    base_counts = {f"n_{kind}": F.col("kind") == kind for kind in base_kinds}
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        F.sort_array(
            F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))
        ).alias("spans"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in (base_counts | extra_counts).items()
        ),
    )

    def format_spans(span_array: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return (
        select_keyed_texts(docs)
        .join(spans_by_doc, DOC_KEY, "left")
        .select(
            "doc_id",
            *(F.coalesce(name, F.lit(0)).alias(name) for name in base_counts),
            F.sha2(
                format_spans(
                    F.filter("spans", lambda span: span["rank"] < len(base_kinds))
                ),
                256,
            ).alias("base_sha256"),
            format_spans(F.col("spans")).alias("spans"),
            *(F.coalesce(name, F.lit(0)).alias(name) for name in extra_counts),
        )
    )
