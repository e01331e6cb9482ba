"""Secret scanning: find credential-like strings and classify them by their prevalence in the corpus.

Three patterns are always reported. A fourth matches any long token and would produce too many false positives, so it
is reported only when the value appears to be private. A value shared by many owners is treated as an example copied
from documentation, while a random-looking value with one owner is probably live. Values are aggregated by SHA-256, so
no secret is written to intermediate tables or results. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_like,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from marketmill.functions.sql import named_columns
from marketmill.llm.documents import document_key, text, unique_column_name
from marketmill.llm.workspace import Workspace, checkpoint_result
from marketmill.operators.joins import prepare_for_skew_join


class Detector(NamedTuple):
    """A prefix regex (``lead``) and a ``value`` regex. Matches don't overlap; values under ``min_length`` are dropped."""

    kind: str
    lead: str
    value: str
    min_length: int


# Match assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]+",
        8,
    ),
    Detector("access", "", "AKIA[A-Z0-9]{12,}", 16),
    Detector("hex", "", "[0-9a-f]{32,}", 32),
)
OWNED_TOKEN = Detector("owned", "", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}=*", 24)
DETECTORS = (*BASE_DETECTORS, OWNED_TOKEN)

# Common placeholders for real credentials.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|placeholder|changeme|your[_-]|xxxx|12345678"
)

REDACTED = "<SECRET>"


@dataclass(frozen=True)
class OwnershipConfig:
    """Ownership columns and thresholds for classifying matched values.

    ``owner`` and ``repository`` are document column names; nulls in each count as one distinct value. A value is an
    example if it appears under at least ``min_owners`` owners, or in at least ``min_repositories`` repositories across
    multiple owners. It looks live if it has letters, digits and at least ``min_distinct_characters`` distinct
    characters, and is not a placeholder.
    """

    owner: str = "source"
    repository: str = "doc_id"
    min_owners: int = 5
    min_repositories: int = 50
    min_distinct_characters: int = 8


def find_secrets(
    docs: DataFrame, config: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each secret's ``document``, ``kind``, ``start``, ``end``, ``n_repositories``, ``n_owners``, ``verdict``.

    The value spans ``start`` to ``end`` (exclusive), in zero-based code points. The last column, ``match_start``, is
    the offset of the full match, which includes the name for an assignment. Spans from base detectors may overlap. The
    verdict is ``example`` for a widely copied value, otherwise ``live`` or ``weak`` based on its characters. A span of
    kind ``owned`` is a live token that no base detector's span covers.

    Null texts have no matches. Null ids are reported as null, and rows with the same id and text are reported once.
    Texts are never truncated, other columns are ignored, and empty input returns an empty result.
    """
    with Workspace() as workspace:
        matches = workspace.store(_find_matches(docs, config))
        prevalence = prepare_for_skew_join(
            _count_repositories_and_owners(matches), "digest"
        )
        is_forked = f"n_owners > 1 AND n_repositories >= {config.min_repositories}"
        is_example = f"n_owners >= {config.min_owners} OR ({is_forked})"
        verdict = expr(
            f"CASE WHEN {is_example} THEN 'example' WHEN looks_live THEN 'live' ELSE 'weak' END"
        )
        classified = (
            _locate_matches(matches)
            .join(prevalence, "digest")
            .withColumn("verdict", verdict)
        )
        findings = classified.filter(
            f"kind != '{OWNED_TOKEN.kind}' OR (verdict = 'live' AND NOT covered)"
        )
        columns = (
            "document",
            "kind",
            "start",
            "end",
            "n_repositories",
            "n_owners",
            "verdict",
            "match_start",
        )
        return checkpoint_result(findings.select(*columns))


def group_spans_by_document(findings: DataFrame) -> DataFrame:
    """Collect findings per ``document`` into ``spans``, sorted by ``match_start`` and then :data:`DETECTORS` order."""
    detector_order = array_position(
        lit([detector.kind for detector in DETECTORS]), col("kind")
    ).alias("place")
    span = struct("match_start", detector_order, "start", "end", "kind", "verdict")
    return prepare_for_skew_join(
        findings.groupBy("document").agg(sort_array(collect_list(span)).alias("spans")),
        "document",
    )


def redact(
    docs: DataFrame, findings: DataFrame, replacement: str = REDACTED
) -> DataFrame:
    """Replace each merged span of ``findings`` in the text, preserving all rows and columns. Null text stays null."""
    preceding_window = "OVER (PARTITION BY document ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    spans = findings.selectExpr(
        "document", "start", "end", f"max(end) {preceding_window} AS reached"
    )
    gap_expr = "if(start <= reached, NULL, struct(coalesce(reached, 0) AS start, start - coalesce(reached, 0) AS length))"
    tail_expr = f"struct(max(end) AS start, {2**31 - 2} - max(end) AS length)"
    gaps_by_document = spans.groupBy("document").agg(
        *named_columns(
            gaps=f"array_append(sort_array(collect_list({gap_expr})), {tail_expr})"
        )
    )

    key_col = unique_column_name(docs, "key")
    gaps_col = unique_column_name(docs, "cut")
    gaps_by_document = prepare_for_skew_join(gaps_by_document, "document").select(
        col("document").alias(key_col), col("gaps").alias(gaps_col)
    )

    def extract_gap_texts(characters: Column) -> Column:
        return transform(
            gaps_col,
            lambda gap: array_join(F.slice(characters, gap.start + 1, gap.length), ""),
        )

    # Slice a character array: substring scans from the start of the text, which is quadratic with many secrets.
    redacted = array_join(
        transform(array(split(text(), "")), extract_gap_texts)[0], replacement
    )
    joined = docs.join(gaps_by_document, document_key() == col(key_col), "left")
    return joined.withColumn(
        "text", when(isnull(gaps_col), col("text")).otherwise(redacted)
    ).drop(key_col, gaps_col)


def _find_matches(docs: DataFrame, config: OwnershipConfig) -> DataFrame:
    """Return all matches with their ``ordinal`` and ``advance`` (end offset from the previous same-kind match's end)."""
    ownership = struct(
        col(config.owner).alias("owner"), col(config.repository).alias("repository")
    )
    matches = concat(
        *(_apply_detector(col("text"), detector) for detector in DETECTORS)
    )
    df = docs.select(document_key(), ownership.alias("holders"), text())
    df = df.select(
        "document", "holders.*", posexplode(matches).alias("ordinal", "match")
    )

    value = col("match.value")
    has_enough_distinct_chars = (
        size(array_distinct(split(value, ""))) >= config.min_distinct_characters
    )
    looks_live = (
        value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & has_enough_distinct_chars
    )
    derived_columns = {
        "length": length(value),
        "digest": unhex(sha2(value, 256)),
        "looks_live": looks_live,
    }
    return (
        df.select("*", "match.kind", "match.advance", "match.match_length")
        .withColumns(derived_columns)
        .drop("match")
    )


def _apply_detector(text_col: Column, detector: Detector) -> Column:
    """Return an array of a detector's matches in the text, with a null value for matches that are too short.

    Spark has no function for the positions of all matches, so they are derived from the match and gap lengths.
    """
    pattern = lit(f"{detector.lead}({detector.value})")

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = regexp_extract_all(match, pattern, 1)[0]
        return struct(
            lit(detector.kind).alias("kind"),
            (length(gap) + length(match)).alias("advance"),
            length(match).alias("match_length"),
            when(length(value) >= detector.min_length, value).alias("value"),
        )

    match_structs = zip_with(
        regexp_extract_all(text_col, pattern, 0),
        split(text_col, pattern),
        build_match_struct,
    )
    matches = F.filter(match_structs, lambda match: match.advance.isNotNull())
    return when(regexp_like(text_col, pattern), matches).otherwise(array())


def _locate_matches(matches: DataFrame) -> DataFrame:
    """Return valid matches with their offsets, flagging those inside a base detector's span as ``covered``."""
    distinct_matches = matches.drop("owner", "repository").distinct()
    end = (
        F.sum("advance")
        .over(Window.partitionBy("document", "kind").orderBy("ordinal"))
        .cast("int")
    )
    spans = (
        distinct_matches.withColumn("end", end)
        .filter("digest IS NOT NULL")
        .withColumn("start", expr("end - length"))
    )
    base_end = when(col("kind") != OWNED_TOKEN.kind, col("end")).otherwise(0)
    max_base_end = F.max(base_end).over(Window.partitionBy("document").orderBy("start"))
    return spans.withColumns(
        {
            "match_start": expr("end - match_length"),
            "covered": max_base_end >= col("end"),
        }
    )


def _count_repositories_and_owners(matches: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per value, in stages that each allow map-side partial aggregation."""
    occurrences = (
        matches.filter("digest IS NOT NULL")
        .select("digest", "owner", "repository")
        .distinct()
    )
    by_owner = occurrences.groupBy("digest", "owner").count()
    return by_owner.groupBy("digest").agg(
        *named_columns(n_repositories="sum(count)", n_owners="count(*)")
    )
