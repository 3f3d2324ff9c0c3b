"""Secret scanning that classifies each credential by its number of distinct owners, using only DataFrame operations.

A value published by many unrelated owners is assumed to be copied from documentation. A random-looking value with a
single owner is likely to be a live credential.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierworks.llm.corpus import checkpoint_and_cleanup


class SecretRule(NamedTuple):
    """A regex rule for detecting one kind of secret.

    ``group`` is the capture group of ``pattern`` that contains the secret, and it must end where the match ends. Rules
    that are not ``certain`` match more broadly.
    """

    kind: str
    pattern: str
    group: int
    min_length: int
    certain: bool


# Credential patterns. Rule order breaks ties between spans with the same start offset.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, 2, 6, True),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", 0, 20, True),
    SecretRule("hex", r"[0-9a-f]{24,}", 0, 24, True),
    SecretRule("url", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1, 8, False),
    SecretRule(
        "opaque",
        r"(?<![A-Za-z0-9+_-])(?=[A-Za-z+_-]*+[0-9])[A-Za-z0-9+_-]{24,}={0,2}",
        0,
        24,
        False,
    ),
)

# Keywords that commonly mark a value as a placeholder.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|your|xxxx"
)
_MIN_DISTINCT_CHARACTERS = 8


def find_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    min_example_owners: int = 3,
    min_example_repos: int = 10,
) -> DataFrame:
    """Scan documents for credentials and return one row per secret.

    The columns are ``doc_id``, ``rule`` (its index in ``RULES``), ``kind``, ``certain``, ``start`` and ``end``
    (zero-based code point offsets, end exclusive), ``value_sha256``, ``repositories``, ``owners``, ``verdict`` and
    ``value_start``.

    For ``certain`` rules the span covers the whole match, so an assignment's span begins with the name. The secret
    itself runs from ``value_start`` to ``end``, and the other rules report only that range.

    ``repository`` and ``owner`` name the columns that identify a document's origin. The verdict is the first that
    applies: ``example`` (at least ``min_example_owners`` owners, or at least two owners and ``min_example_repos``
    repositories), ``placeholder`` (does not look random), ``live`` (one owner) or ``shared``. Matches of ``certain``
    rules are always reported. Others are reported only if they are live and no ``certain`` secret has the same
    ``value_start``.

    Matches of a rule do not overlap, and values are only returned hashed. All null owners count as one, as do null
    repositories. Null text produces no matches, and duplicate rows count once.
    """
    candidates = checkpoint_and_cleanup(_find_candidates(docs, repository, owner))
    usage_counts = candidates.groupBy("value_sha256").agg(
        F.count_distinct("owner", "repository").alias("repositories"),
        F.count_distinct("owner").alias("owners"),
    )
    verdict = f"""CASE
        WHEN owners >= {min_example_owners} OR owners > 1 AND repositories >= {min_example_repos} THEN 'example'
        WHEN NOT looks_random THEN 'placeholder' WHEN owners = 1 THEN 'live' ELSE 'shared' END"""
    classified = candidates.join(
        checkpoint_and_cleanup(usage_counts), "value_sha256"
    ).withColumn("verdict", F.expr(verdict))
    return classified.where("certain OR verdict = 'live' AND NOT known").select(
        *("doc_id", "rule", "kind", "certain", "start", "end"),
        *("value_sha256", "repositories", "owners", "verdict", "value_start"),
    )


def _find_candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Return matches that meet their rule's ``min_length``. End offsets are a running sum of gap and match lengths."""
    with_owners = docs.where("doc_id IS NOT NULL").select(
        "doc_id",
        "text",
        F.xxhash64(repository).alias("repository"),
        F.xxhash64(owner).alias("owner"),
    )
    rule_matches = F.posexplode(F.array(*map(_extract_matches, RULES))).alias(
        "rule", "matches"
    )
    by_rule = with_owners.select("doc_id", "repository", "owner", rule_matches)
    matches = by_rule.select("*", F.posexplode("matches").alias("nth", "match"))
    value = F.col("match.value")
    match_details = matches.select(
        *("doc_id", "repository", "owner", "rule", "nth"),
        (F.length("match.gap") + F.length("match.whole")).alias("advance"),
        F.length("match.whole").alias("match_length"),
        F.length(value).alias("length"),
        F.sha2(value, 256).alias("value_sha256"),
        _looks_random(value).alias("looks_random"),
        *map(_rule_attribute, ("kind", "min_length", "certain")),
    )
    distinct_matches = (
        match_details.where("length IS NOT NULL").distinct().repartition("doc_id")
    )
    end = F.sum("advance").over(
        Window.partitionBy("doc_id", "repository", "owner", "rule").orderBy("nth")
    )
    starts = {
        "start": F.expr("end - if(certain, match_length, length)"),
        "value_start": F.expr("end - length"),
    }
    spans = (
        distinct_matches.withColumn("end", end)
        .withColumns(starts)
        .where("length >= min_length")
    )
    return spans.withColumn(
        "known", F.bool_or("certain").over(Window.partitionBy("doc_id", "value_start"))
    )


def _rule_attribute(name: str) -> Column:
    return F.get(F.lit([getattr(rule, name) for rule in RULES]), "rule").alias(name)


def _extract_matches(rule: SecretRule) -> Column:
    """Return each match of ``rule`` in ``text`` with the preceding gap, or null in the common case of no match."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    return F.when(F.rlike("text", pattern), matches)


def _looks_random(value: Column) -> Column:
    has_varied_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        has_varied_chars
        & value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )
