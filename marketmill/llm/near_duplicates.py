"""Near-duplicate detection with bottom-k MinHash sketches from one hash function.

1. Compute a sketch per document. Documents with identical shingle sets are linked and reduced to one representative.
2. Build an inverted index of sketch values to find overlapping sketches. Prefix filtering indexes only a sketch's
   rarest values, enough for near-duplicates to share a posting list. Boilerplate is frequent, so it is mostly excluded.
3. Assign candidates to groups (``family``) by their longest posting list, and split each group into bounded-size
   buckets. A task compares one bucket by union-sketch estimate, then by exact Jaccard similarity. One representative
   per cluster advances to the next round, so connecting a large cluster takes work linear in its size.
4. Compare documents that still share a posting list with another component in tiles (pairs of buckets), so that every
   overlap is checked. Already connected pairs are skipped, as are pages that share a template but each have too much
   unique text.

Tasks return a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from marketmill.functions.sql import named_columns
from marketmill.llm.bottom_k import SimilarityConfig, cluster_texts
from marketmill.llm.components import find_connected_components, relabel
from marketmill.llm.documents import (
    DOCUMENT_KEY_SCHEMA,
    doc_id,
    document_key,
    map_texts,
    text,
    unique_column_name,
)
from marketmill.llm.workspace import Workspace, checkpoint_result
from marketmill.operators.joins import prepare_for_skew_join

# Approximate limits on the text bytes and document count per bucket.
BUCKET_BYTES = 2 * 2**20
BUCKET_DOCUMENTS = 256


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    cell_documents: int = BUCKET_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the ``document`` key for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it equals ``doc_id``.
    Shingles are compared by 64-bit hashes. ``cell_documents`` only controls task size and doesn't affect the result.

    Null texts and texts without words have no shingles and match nothing. Rows that share an id form one graph node.
    A row with a null id matches nothing, has a null ``component_id`` and is kept. Texts are never truncated, other
    columns are ignored, and empty input returns an empty result.
    """
    with Workspace() as workspace:
        sketches = workspace.store(_compute_sketches(docs, config))
        postings = workspace.store(
            _build_shared_postings(
                workspace.store(_select_prefix_values(sketches, config))
            )
        )
        candidates = workspace.store(
            _get_candidate_documents(docs, postings, cell_documents)
        )

        initial_components = find_connected_components(
            _link_identical_shingle_sets(sketches).union(
                _link_within_candidate_groups(candidates, config, workspace)
            ),
            workspace,
        )
        merged_components = find_connected_components(
            _link_across_components(
                candidates, postings, initial_components, config, workspace
            ),
            workspace,
        )

        labeled = sketches.selectExpr(
            "document", "n_shingles", "document.doc_id AS component_id"
        )
        labeled = relabel(
            relabel(labeled, "component_id", initial_components),
            "component_id",
            merged_components,
        )
        kept_expr = "document.doc_id <=> component_id AS kept"
        return checkpoint_result(
            labeled.selectExpr(
                "document.doc_id", "n_shingles", "component_id", kept_expr, "document"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all columns, deduplicated by id and text."""
    key_col = unique_column_name(docs, "document")
    row_number_col = unique_column_name(docs, "copy")
    duplicate_keys = (
        find_near_duplicates(docs, config)
        .filter("NOT kept")
        .select(col("document").alias(key_col))
    )
    window = Window.partitionBy(key_col).orderBy(xxhash64(struct("*").cast("string")))
    deduplicated = (
        docs.withColumn(key_col, document_key())
        .withColumn(row_number_col, row_number().over(window))
        .filter(col(row_number_col) == 1)
    )
    return deduplicated.join(duplicate_keys, key_col, "left_anti").drop(
        key_col, row_number_col
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> tuple:
        shingle_sets = config.sets(batch["text"])
        set_keys = [
            xxhash.xxh3_128_digest(shingles.values.to_numpy())
            for shingles in shingle_sets
        ]
        return (
            batch["document"],
            pc.list_value_length(shingle_sets),
            set_keys,
            pc.list_slice(shingle_sets, 0, config.sketch_size),
        )

    schema = f"{DOCUMENT_KEY_SCHEMA}, n_shingles bigint, set_key binary, sketch array<bigint>"
    return map_texts(docs.select(document_key(), text()), schema, sketch_batch)


def _filter_valid_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.filter("n_shingles > 0 AND document.doc_id IS NOT NULL")


def _link_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    keyed_docs = _filter_valid_sketches(sketches).selectExpr(
        "set_key", "document.doc_id AS one"
    )
    representatives = (
        keyed_docs.groupBy("set_key")
        .agg(*named_columns(other="min(one)", last="max(one)"))
        .filter("other < last")
    )
    return keyed_docs.join(
        prepare_for_skew_join(representatives, "set_key"), "set_key"
    ).select("one", "other")


def _select_prefix_values(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(node, value)`` for each distinct sketch's rarest values, keeping those shared with another sketch.

    If a near-duplicate's sketch can lack at most d of a sketch's values, their rarest common value is among its d + 1
    rarest. Both the sampling error and the shingle set size bound d.
    """
    grouped_sketches = _filter_valid_sketches(sketches).groupBy(
        "set_key", "n_shingles", "sketch"
    )
    max_missing_expr = f"n_shingles * {100 - config.percent} DIV {config.percent}"
    sketch_values = grouped_sketches.agg(
        *named_columns(node="min(xxhash64(document))")
    ).selectExpr(
        "node",
        f"int(size(sketch) - 1 - least({config.tolerated_differences}, {max_missing_expr})) AS n_unlisted",
        "explode(sketch) AS value",
    )
    frequencies = (
        sketch_values.groupBy("value")
        .agg(*named_columns(frequency="count(node)"))
        .filter("frequency > 1")
    )
    return (
        sketch_values.join(prepare_for_skew_join(frequencies, "value"), "value")
        .groupBy("node", "n_unlisted")
        .agg(
            *named_columns(shared="sort_array(collect_list(struct(frequency, value)))")
        )
        .filter("size(shared) > n_unlisted")
        .selectExpr(
            "node",
            "explode(slice(shared.value, 1, size(shared) - n_unlisted)) AS value",
        )
    )


def _build_shared_postings(prefix_values: DataFrame) -> DataFrame:
    """Return postings from lists with multiple nodes, with each list's ``length`` and smallest node (``head``)."""
    list_stats = (
        prefix_values.groupBy("value")
        .agg(*named_columns(length="count(*)", head="min(node)"))
        .filter("length > 1")
    )
    return prefix_values.join(prepare_for_skew_join(list_stats, "value"), "value")


def _get_candidate_documents(
    docs: DataFrame, postings: DataFrame, cell_documents: int
) -> DataFrame:
    """Return candidate documents with their ``text``, group (``family``) and ``weight`` for bucket sizing."""
    candidate_groups = postings.groupBy("node").agg(
        *named_columns(family="max(struct(length, head)).head")
    )
    texts = docs.select(
        xxhash64(document_key()).alias("node"), doc_id().alias("component"), text()
    )
    weight = greatest(octet_length("text"), lit(BUCKET_BYTES // cell_documents))
    return (
        texts.join(prepare_for_skew_join(candidate_groups, "node"), "node")
        .distinct()
        .withColumn("weight", weight)
    )


def _required_bucket_count() -> Column:
    return ceil(F.sum("weight") / BUCKET_BYTES).alias("n_cells")


def _compare_within_tiles(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return component edges ``(one, other)`` per ``tile``, with the cluster's representative node as ``delegate``."""

    def find_edges(tile: pa.Table) -> pa.Table:
        component_ids = tile["component"].to_numpy()
        nodes = tile["node"].to_numpy()
        center_indices = cluster_texts(
            tile["text"].combine_chunks(), component_ids, config
        )
        is_merged = component_ids != component_ids[center_indices]
        return pa.table(
            {
                "one": component_ids[is_merged],
                "other": component_ids[center_indices][is_merged],
                "delegate": nodes[center_indices][is_merged],
            }
        )

    grouped = tiles.select("tile", "node", "component", "text").groupBy("tile")
    return grouped.applyInArrow(find_edges, "one bigint, other bigint, delegate bigint")


def _link_within_candidate_groups(
    candidates: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Find edges within each bucket, then recurse on each group's representatives (at most half of its nodes)."""
    bucket_counts = workspace.store(
        candidates.groupBy("family").agg(_required_bucket_count())
    )
    bucketed = candidates.join(bucket_counts, "family").withColumn(
        "tile", expr("xxhash64(family, pmod(node, n_cells))")
    )
    edges = workspace.store(_compare_within_tiles(bucketed, config))
    if bucket_counts.filter("n_cells > 1").count() == 0:
        return edges.select("one", "other")
    representative_nodes = prepare_for_skew_join(
        edges.selectExpr("delegate AS node").distinct(), "node"
    )
    representatives = workspace.store(
        bucketed.filter("n_cells > 1")
        .join(representative_nodes, "node")
        .select(*candidates.columns)
    )
    return edges.select("one", "other").union(
        _link_within_candidate_groups(representatives, config, workspace)
    )


def _link_across_components(
    candidates: DataFrame,
    postings: DataFrame,
    components: DataFrame,
    config: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Find the remaining edges between components by comparing documents that share a posting list but not a bucket."""
    nodes = workspace.store(_regroup_candidates(candidates, components))
    labeled_postings = workspace.store(
        postings.select("value", "node").join(nodes, "node")
    )
    component_ranges = labeled_postings.groupBy(
        "value", col("family").alias("partner")
    ).agg(*named_columns(lowest="min(component)", highest="max(component)"))
    comparisons = workspace.store(
        labeled_postings.join(component_ranges, "value")
        .filter(
            "(family != partner OR was_cut) AND (component != lowest OR component != highest)"
        )
        .select("node", "component", "weight", "family", "partner")
        .distinct()
    )
    comparisons = workspace.store(
        _prune_candidates(comparisons, candidates, config, workspace)
    )

    bucket_counts = workspace.store(
        comparisons.groupBy("family", "partner").agg(_required_bucket_count())
    )
    partner_bucket_counts = bucket_counts.selectExpr(
        "partner AS family", "family AS partner", "n_cells AS n_facing"
    )
    tiles = (
        comparisons.join(candidates.select("node", "text"), "node")
        .join(bucket_counts, ["family", "partner"])
        .join(partner_bucket_counts, ["family", "partner"])
        .selectExpr(
            "*",
            "xxhash64(family, pmod(node, n_cells)) AS own",
            "explode(sequence(0, n_facing - 1)) AS cell",
        )
        .withColumn(
            "tile", expr("xxhash64(sort_array(array(own, xxhash64(partner, cell))))")
        )
    )
    return _compare_within_tiles(tiles, config)


def _prune_candidates(
    comparisons: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Drop comparisons that cannot match, using the exact fraction of shingles each candidate shares with others.

    For a threshold t, that fraction must reach t for both documents and 2t / (1 + t) for the smaller one. Candidates
    that reach the higher bound are marked ``core``, and two non-core candidates are never compared.
    """
    texts = candidates.join(
        prepare_for_skew_join(comparisons.select("node").distinct(), "node"), "node"
    ).select("node", "text")
    schema = "node bigint, shingles array<bigint>"
    shingle_sets = workspace.store(
        map_texts(
            texts, schema, lambda batch: (batch["node"], config.sets(batch["text"]))
        )
    )
    by_shingle = shingle_sets.selectExpr(
        "node", "explode(shingles) AS shingle"
    ).groupBy("shingle")
    unshared_counts = (
        by_shingle.agg(*named_columns(node="min(node)", n_holders="count(*)"))
        .filter("n_holders = 1")
        .groupBy("node")
        .count()
    )
    shingle_counts = shingle_sets.selectExpr(
        "node", "bigint(size(shingles)) AS size"
    ).join(unshared_counts, "node", "left")
    shared_count_expr = "(size - coalesce(count, 0))"
    percent = config.percent
    eligible = shingle_counts.filter(f"100 * {shared_count_expr} >= {percent} * size")
    return (
        comparisons.join(
            eligible.selectExpr(
                "node",
                f"{100 + percent} * {shared_count_expr} >= {2 * percent} * size AS core",
            ),
            "node",
        )
        .withColumn(
            "facing_core", expr("explode(if(core, array(true, false), array(true)))")
        )
        .withColumns(
            {
                "family": xxhash64("family", "core"),
                "partner": xxhash64("partner", "facing_core"),
            }
        )
        .select(*comparisons.columns)
    )


def _regroup_candidates(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Relabel candidates with their current components, moving any component larger than a bucket to its own group.

    ``was_cut`` marks candidates whose original group spanned several buckets, so not all of its pairs were compared.
    """
    nodes = relabel(candidates.drop("text"), "component", components)

    def flag_oversized_groups(key_col: str, flag_col: str) -> DataFrame:
        oversized = (
            nodes.groupBy(key_col).agg(_required_bucket_count()).filter("n_cells > 1")
        )
        return prepare_for_skew_join(
            oversized.select(key_col, lit(True).alias(flag_col)), key_col
        )

    return (
        nodes.join(flag_oversized_groups("family", "was_cut"), "family", "left")
        .join(flag_oversized_groups("component", "is_crowd"), "component", "left")
        .withColumn("family", expr("if(is_crowd, xxhash64(component), family)"))
        .selectExpr(
            "node", "component", "weight", "family", "was_cut IS NOT NULL AS was_cut"
        )
    )
