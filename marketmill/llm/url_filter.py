"""URL filtering using explicit rules and a per-host tree of path templates learned from labelled pages.

Numbers and identifiers in path segments are first replaced with placeholders. The tree is then built level by level:
siblings that are rare, or whose labels don't differ significantly from their parent's, are merged into one ``*``
branch along with their subtrees. A template is rejected when its smoothed bad-label rate is high.

Only built-in Spark expressions are used. The tree is learned from counts per host and normalized path, so a large host
is partially aggregated before any shuffle and never ends up in a single task.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    translate,
    when,
)

from marketmill.functions.sql import named_columns
from marketmill.llm.workspace import Workspace, checkpoint_result
from marketmill.operators.joins import prepare_for_skew_join

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Patterns for the variable parts of a path segment, mapped to their placeholders. Applied in this order.
_PATH_PLACEHOLDERS = {
    r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}": "{id}",
    r"[0-9]+": "{n}",
}

_COUNT_COLUMNS = ("n_pages", "n_labelled", "n_bad")


class Rule(NamedTuple):
    """An allow or block rule for paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parameters for learning path templates.

    A branch stays unmerged if it has at least ``min_pages`` pages and its bad-label rate is at least ``min_deviations``
    standard errors from its parent's. Its purity is that rate, smoothed with ``prior_labels`` pseudo-counts at the
    parent's purity. Templates with a purity of ``reject_purity`` or more are rejected. Segments from position ``depth``
    onward are treated as one segment.
    """

    min_pages: int = 5
    min_deviations: float = 3.0
    prior_labels: float = 5.0
    reject_purity: float = 0.8
    depth: int = 8


def is_junk_content(
    html: str | Column, min_words: int = 50, max_symbol_ratio: float = 0.1
) -> Column:
    """Flag pages with too few visible words or too many symbols, as a fallback label. Null input returns null."""
    visible_text = regexp_replace(
        html, r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*>|&\w{1,8};", " "
    )
    n_symbols = length(visible_text) - length(translate(visible_text, "!#$%&*@|", ""))
    return (regexp_count(visible_text, lit(r"\S+")) < min_words) | (
        n_symbols > max_symbol_ratio * length(visible_text)
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``). The ``is_bad`` label is true, false or null if unlabelled.

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule`` or null, that rule's ``verdict`` (falling
    back to the tree's), and the page's ``template`` and ``purity``. ``block`` wins ties between rules of equal length.

    A URL that is null or lacks ``://`` gets an empty host and path, and is classified like any other. Without labels no
    template is rejected. Null ids pass through, duplicate rows are each counted, long URLs are not truncated, other
    columns are ignored, and empty input gives an empty result.
    """
    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        is_bad.cast("boolean").alias("is_bad"),
    )
    urls = checkpoint_result(parsed.withColumn("shape", _normalize_path(col("path"))))

    scored_urls = urls.join(
        learn_templates(urls, config), ["host", "shape"]
    ).withColumn("fit", _match_longest_rule(rules))
    tree_verdict = when(col("purity") >= config.reject_purity, "block").otherwise(
        "allow"
    )
    verdict = coalesce("fit.verdict", tree_verdict).alias("verdict")
    return scored_urls.select(
        "page_id", "host", "path", "fit.rule", verdict, "template", "purity"
    )


def learn_templates(urls: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Learn a ``template`` and ``purity`` for each ``host`` and normalized path (``shape``) from ``is_bad`` labels."""
    counts = named_columns(
        n_pages="count(*)", n_labelled="count(is_bad)", n_bad="count_if(is_bad)"
    )
    with Workspace() as workspace:
        # The empty segment before a path's first slash is the root of the host's tree.
        segments = split("shape", "/", config.depth + 1)
        shapes = workspace.store(
            urls.groupBy("host", "shape").agg(*counts).withColumn("segments", segments)
        )
        n_levels, global_bad_rate = shapes.selectExpr(
            "max(size(segments))", "try_divide(sum(n_bad), sum(n_labelled))"
        ).first()
        shapes = shapes.withColumns(
            {
                "branches": array().cast("array<string>"),
                "purity": lit(global_bad_rate or 0.0),
            }
        )
        for level in range(n_levels or 0):
            shapes = workspace.store(_add_tree_level(shapes, level, config, workspace))
        return checkpoint_result(
            shapes.select(
                "host", "shape", array_join("branches", "/").alias("template"), "purity"
            )
        )


def _normalize_path(path: Column) -> Column:
    for pattern, placeholder in _PATH_PLACEHOLDERS.items():
        path = regexp_replace(path, pattern, placeholder)
    return path


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    match_exprs = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict),
            reverse=True,
        )
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _add_tree_level(
    shapes: DataFrame, level: int, config: TemplateTreeConfig, workspace: Workspace
) -> DataFrame:
    """Add one level to every host's tree. Paths that end at a node form an unnamed branch of that node."""
    shapes_with_child = shapes.selectExpr(
        "*",
        f"struct(struct(host, branches) AS node, get(segments, {level}) AS name) AS child",
    )
    children = shapes_with_child.groupBy("child").agg(
        *named_columns(**{column: f"sum({column})" for column in _COUNT_COLUMNS})
    )
    children = workspace.store(
        _merge_similar(children.selectExpr("child.node", "*"), config)
    )

    branch_counts = children.groupBy("branch").agg(
        *named_columns(branch_labelled="sum(n_labelled)", branch_bad="sum(n_bad)")
    )
    child_branches = children.select("child", "branch").join(
        prepare_for_skew_join(branch_counts, "branch"), "branch"
    )
    smoothed_purity = f"(branch_bad + {config.prior_labels}D * purity) / (branch_labelled + {config.prior_labels}D)"
    updated_columns = {
        "branches": array_compact(array_append("branches", col("branch.name"))),
        "purity": expr(f"if(branch.is_whole, purity, {smoothed_purity})"),
    }
    return (
        shapes_with_child.join(child_branches, "child")
        .withColumns(updated_columns)
        .select(*shapes.columns)
    )


def _merge_similar(children: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Assign each child a ``branch``: its own if it differs significantly or has no sibling, else its parent's ``*``.

    A branch marked ``is_whole`` contains all of its parent's pages, so it adds no evidence to the parent's purity.
    """
    node_stats = children.groupBy("node").agg(
        *named_columns(
            n_children="count(*)",
            n_named="count(child.name)",
            share="try_divide(sum(n_bad), sum(n_labelled))",
        )
    )
    z_score = "try_divide(abs(n_bad - share * n_labelled), sqrt(n_labelled * share * (1 - share)))"
    is_significant = (
        f"n_pages >= {config.min_pages} AND {z_score} >= {config.min_deviations}"
    )
    branch_name = (
        f"if(child.name IS NULL OR n_named = 1 OR ({is_significant}), child.name, '*')"
    )
    branch = f"struct(node, {branch_name} AS name, n_children = 1 AND size(node.branches) > 0 AS is_whole) AS branch"
    return children.join(prepare_for_skew_join(node_stats, "node"), "node").selectExpr(
        "child", *_COUNT_COLUMNS, branch
    )
