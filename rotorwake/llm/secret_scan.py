"""Secret scanning that uses owner counts to distinguish credentials from documentation examples.

A live credential belongs to one owner, however often that owner repeats it. A value that appears
under many unrelated owners is assumed to be copied from documentation. Candidates are therefore
hashed, and distinct repositories and owners are counted per hash across the corpus. The counts use
a two-stage aggregation to avoid skew from very frequent values or owners.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwake.llm.corpus import DOC_KEY, select_keyed_texts, bind_once, materialise
from rotorwake.llm.spans import find_spans, rewrite_documents, build_span_report

BASE_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""",
    "access": r"AKIA[A-Z0-9]{12,}+",
    "hex": r"[0-9a-f]{32,}+",
}

# Looser patterns, reported only if the value is classified as live: tokens with a well-known service
# prefix, bearer tokens, and passwords inside URLs.
EXTRA_PATTERNS = {
    "service": r"\b(?:gh[opsu]_|github_pat_|glpat-|xox[abp]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,}+",
    "bearer": r"Bearer\x20[A-Za-z0-9+/_.=-]{20,}+",
    "url": r"://[^\s:/@]++:[^\s:/@]{8,}+@",
}

# Keywords that indicate a placeholder value.
PLACEHOLDER_PATTERN = (
    r"(?i)changeme|dummy|example|password|placeholder|redacted|sample|xxxx|your"
)

MIN_ASSIGNED_CHARS = 8


class SecretScanConfig(NamedTuple):
    """Classification thresholds. An example must meet both count thresholds. Entropy is in bits per character."""

    example_owners: int = 3
    example_repositories: int = 5
    live_entropy: float = 2.5


def _entropy(value: Column) -> Column:
    def compute_entropy_term(character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character, F.lit(""))) / F.length(
            value
        )
        return -probability * F.log2(probability)

    characters = F.array_distinct(F.split(value, ""))
    return F.aggregate(
        characters,
        F.lit(0.0),
        lambda acc, character: acc + compute_entropy_term(character),
    )


def _find_candidates(texts: DataFrame, rule: SecretScanConfig) -> DataFrame:
    """Return candidate spans with a `looks_live` flag, replacing each plaintext secret with its SHA-256 hash."""
    is_assignment = F.col("kind") == "assign"
    secret = F.when(
        is_assignment, F.regexp_extract("value", BASE_PATTERNS["assign"], 1)
    ).otherwise(F.col("value"))
    looks_live = bind_once(
        secret,
        lambda value: (_entropy(value) >= rule.live_entropy)
        & ~value.rlike(PLACEHOLDER_PATTERN),
    )
    matches = find_spans(texts, BASE_PATTERNS | EXTRA_PATTERNS).filter(
        F.length(secret) >= MIN_ASSIGNED_CHARS
    )
    return matches.withColumns(
        {"secret_sha256": F.sha2(secret, 256), "looks_live": looks_live}
    ).drop("value")


def find_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repo_col: str = "doc_id",
    rule: SecretScanConfig = SecretScanConfig(),
) -> DataFrame:
    """Return one row per candidate: its `find_spans` span, `secret_sha256`, `n_owners`, `n_repositories`, `verdict`.

    `owner_col` and `repo_col` name columns of `docs`. The verdict is `example` if the value meets both
    count thresholds (inclusive), otherwise `live` if it has high entropy and is not a placeholder,
    otherwise `weak`. `BASE_PATTERNS` candidates are always returned, `EXTRA_PATTERNS` ones only if live.

    Null owners count as one owner, and an owner's null repositories as one repository. Null and
    empty texts have no candidates, and candidates from duplicate rows are deduplicated.
    """
    texts = select_keyed_texts(
        docs, F.col(owner_col).alias("owner"), F.col(repo_col).alias("repository")
    )
    candidates = materialise(_find_candidates(texts, rule), "secret-candidates")
    secret_locations = (
        candidates.join(texts, DOC_KEY)
        .select("secret_sha256", "owner", "repository")
        .distinct()
    )
    repos_per_owner = secret_locations.groupBy("secret_sha256", "owner").count()
    usage_counts = repos_per_owner.groupBy("secret_sha256").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
    is_example = (F.col("n_owners") >= rule.example_owners) & (
        F.col("n_repositories") >= rule.example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("weak")
    )
    classified = candidates.join(
        materialise(usage_counts, "secret-owners"), "secret_sha256"
    ).withColumn("verdict", verdict)
    return classified.filter(
        F.col("kind").isin(*BASE_PATTERNS) | (F.col("verdict") == "live")
    ).drop("looks_live")


def report_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repo_col: str = "doc_id",
    rule: SecretScanConfig = SecretScanConfig(),
) -> DataFrame:
    """Build a span report of `find_secrets` with `n_live` and `n_example`. Live spans also appear as kind `live`."""
    secrets = find_secrets(docs, owner_col, repo_col, rule).select(
        *DOC_KEY, "kind", "start", "end", "verdict"
    )
    live_secrets = (
        secrets.filter(F.col("verdict") == "live")
        .withColumn("kind", F.lit("live"))
        .distinct()
    )
    count_conditions = {
        "n_live": F.col("kind") == "live",
        "n_example": F.col("verdict") == "example",
    }
    return build_span_report(
        docs, secrets.union(live_secrets), list(BASE_PATTERNS), **count_conditions
    )


def mask_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repo_col: str = "doc_id",
    rule: SecretScanConfig = SecretScanConfig(),
) -> DataFrame:
    """Replace live and weak candidates in `docs` with `[secret]`, leaving documentation examples unchanged."""
    secrets = find_secrets(docs, owner_col, repo_col, rule)
    return rewrite_documents(
        docs, secrets.filter(F.col("verdict") != "example"), F.lit("[secret]")
    )
