"""Detect credentials and use ownership counts to distinguish leaked secrets from examples.

A key copied from documentation appears under many unrelated owners, whereas a real key has one. Each
candidate value is therefore hashed, and distinct repositories and owners are counted per hash across
the corpus. The scan emits only hashes and offsets: no secret is shuffled, stored or returned.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.steps import Workspace, materialize_result, salted_lookup


@dataclass(frozen=True)
class SecretRule:
    """A detection rule based on the leftmost non-overlapping matches of ``pattern``.

    Capture group ``value`` must have at least ``min_length`` characters. ``cues`` act as a prefilter:
    a text containing none of them cannot match and is skipped. Matches of a ``tentative`` rule are
    reported only if they are classified as live.
    """

    kind: str
    pattern: str
    value: int = 0
    min_length: int = 1
    cues: Sequence[str] = ()
    tentative: bool = False


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value=2,
        min_length=6,
        cues=(":", "="),
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", cues=("AKIA",)),
    SecretRule("hex", "[0-9a-f]{24,}"),
    SecretRule(
        "service",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
        cues=("_", "-", "AIza"),
        tentative=True,
    ),
    SecretRule(
        "bearer",
        r"Bearer +([A-Za-z0-9._~+/-]{20,}=*)",
        value=1,
        cues=("Bearer",),
        tentative=True,
    ),
    SecretRule(
        "url",
        r"(?<=://)[^\s:/@]++:([^\s:/@]++)(?=@)",
        value=1,
        cues=("://",),
        tentative=True,
    ),
    SecretRule(
        "jwt",
        r"(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.([\w-]{16,})",
        value=1,
        cues=(".eyJ",),
        tentative=True,
    ),
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s\\]{40,}+)(?:-----END [A-Z ]{0,32}-----)?",
        value=1,
        cues=("PRIVATE KEY-----",),
        tentative=True,
    ),
)

# Substrings commonly used in placeholder credentials.
_PLACEHOLDER = "(?i)example|sample|dummy|placeholder|redacted|change_?me|your[_-]|password|secret|xxxx|12345"


def scan_secrets(
    documents: DataFrame,
    repository: Column | str,
    owner: Column | str,
    example_owners: int = 3,
    example_repositories: int = 20,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Scan each row's full ``text`` and return its ``doc_id`` and ``findings``.

    A finding has a ``kind``, ``start`` and ``end`` code point offsets, the ``secret_sha256`` of its value,
    the corpus-wide ``n_repositories`` and ``n_owners`` for that value, and a ``verdict``:

    - ``example`` if it has at least ``example_owners`` owners, or has multiple owners and appears in
      at least ``example_repositories`` repositories;
    - otherwise ``placeholder`` if the value doesn't look generated;
    - otherwise ``live``. A single owner's key is live regardless of how many repositories contain it.

    Findings are sorted by start offset, then by rule order. Null or empty text has no findings. Duplicate
    rows and rows with a null id each get their own findings. Null counts as a distinct owner or repository.
    Other columns are ignored, and empty input returns no rows.
    """
    text = F.coalesce("text", F.lit(""))
    with Workspace(documents.sparkSession) as workspace:
        scanned = workspace.keep(
            documents.select(
                F.struct("doc_id", F.xxhash64(text).alias("version")).alias("document"),
                F.struct(
                    _alias_column(owner, "owner"),
                    _alias_column(repository, "repository"),
                ).alias("place"),
                F.array(*[_extract_matches(text, rule) for rule in rules]).alias(
                    "matches"
                ),
            )
        )
        matched = scanned.filter(F.size(F.flatten("matches")) > 0)
        candidates = salted_lookup(
            _explode_candidates(matched),
            _aggregate_ownership(matched),
            ["secret_sha256"],
            "document",
        )

        is_example = (F.col("n_owners") >= example_owners) | (
            (F.col("n_owners") > 1) & (F.col("n_repositories") >= example_repositories)
        )
        verdict = (
            F.when(is_example, "example")
            .when(F.col("generated"), "live")
            .otherwise("placeholder")
        )
        is_tentative = F.lit([rule.tentative for rule in rules])[F.col("rule")]
        classified = candidates.withColumns(
            {
                "verdict": verdict,
                "kind": F.lit([rule.kind for rule in rules])[F.col("rule")],
            }
        ).filter(~is_tentative | (F.col("verdict") == "live"))

        finding = F.struct(
            "kind",
            "start",
            "end",
            "secret_sha256",
            "n_repositories",
            "n_owners",
            "verdict",
        )
        sorted_findings = F.sort_array(
            F.collect_list(F.struct("start", "rule", finding.alias("finding")))
        )
        findings_by_document = classified.groupBy("document").agg(
            sorted_findings["finding"].alias("findings")
        )
        results = scanned.select("document").join(
            findings_by_document, "document", "left"
        )
        return materialize_result(
            results.select(
                "document.doc_id", F.coalesce("findings", F.array()).alias("findings")
            )
        )


def _alias_column(column: Column | str, name: str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).alias(name)


def _extract_matches(text: Column, rule: SecretRule) -> Column:
    """Return each match's length, preceding gap length and hash, which is null if the value is too short."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.value).alias("value"),
    )

    def build_match_struct(part: Column) -> Column:
        value = part["value"]
        return F.struct(
            F.length(part["gap"]).alias("gap"),
            F.length(part["whole"]).alias("length"),
            F.when(F.length(value) >= rule.min_length, F.sha2(value, 256)).alias(
                "secret_sha256"
            ),
            _looks_generated(value).alias("generated"),
        )

    has_cue = reduce(or_, map(text.contains, rule.cues)) if rule.cues else F.lit(True)
    matches = F.transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()), build_match_struct
    )
    return F.when(has_cue & text.rlike(rule.pattern), matches).otherwise(F.array())


def _looks_generated(value: Column) -> Column:
    """Check that a value has enough distinct characters, digits or mixed case, and no placeholder text."""
    has_enough_distinct_chars = F.size(F.array_distinct(F.split(value, ""))) >= 7
    return (
        has_enough_distinct_chars
        & value.rlike("[0-9]|[a-z][A-Z]")
        & ~value.rlike(_PLACEHOLDER)
    )


def _explode_candidates(matched: DataFrame) -> DataFrame:
    """Return one row per valid match. Regex extraction gives no offsets, so they are running sums of lengths."""
    matches = (
        matched.select("document", "matches")
        .distinct()
        .select("document", F.posexplode("matches").alias("rule", "of_rule"))
        .select("document", "rule", F.posexplode("of_rule").alias("number", "match"))
        .select("document", "rule", "number", "match.*")
    )
    running_window = Window.partitionBy("document", "rule").orderBy("number")
    return (
        matches.withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(running_window)
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .filter(F.col("secret_sha256").isNotNull())
    )


def _aggregate_ownership(matched: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per secret, aggregating in stages to avoid skew on hot keys."""
    occurrences = matched.select(
        "place.*", F.explode(F.flatten("matches")["secret_sha256"]).alias("hash")
    )
    by_owner = (
        occurrences.filter(F.col("hash").isNotNull())
        .distinct()
        .groupBy("hash", "owner")
        .count()
    )
    return by_owner.groupBy(F.col("hash").alias("secret_sha256")).agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
