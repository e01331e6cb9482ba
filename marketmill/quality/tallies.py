"""Compute the counts for many data quality checks in a single query.

Every check reduces to a :class:`CountSpec`: a table's rows filtered by a predicate, grouped by a key and optionally
matched against a parent column. Run separately, a hundred checks would need a hundred scans and dozens of joins.
Here each table is scanned once, and a row emits each of its keys once, however many specs use it. One aggregation
then groups equal child and parent keys and keeps a counter per predicate. No join is needed, and map-side partial
aggregation collapses hot keys. The same applies to specs without a key, which share one entry per row.
Keys make up nearly all of the shuffle data, so they are packed before the shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame

from marketmill.functions.ids import packed, unpacked
from marketmill.functions.sql import identifier, named_columns

TableResolver = Callable[[str], DataFrame]


@dataclass(frozen=True)
class CountSpec:
    """Specifies a count of the rows in ``table`` that match ``where``, grouped by ``key``.

    ``parent`` is an optional (table, column) that the key references. Key values are compared as strings, and nulls
    compare as equal.
    """

    table: str
    where: str = "true"
    key: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None


@dataclass(frozen=True)
class Counts:
    """The row and key counts computed for a :class:`CountSpec`."""

    rows: int = 0
    keys: int = 0
    repeated_keys: int = 0
    repeated_rows: int = 0
    orphan_rows: int = 0


CountsBySpec = dict[CountSpec, Counts]


class _GroupKey(NamedTuple):
    table: str
    columns: tuple[str, ...]


class _Counter(NamedTuple):
    """A conditional count of the rows that match ``where``, per value of ``key``."""

    key: _GroupKey
    where: str


def _counters_for_spec(tally: CountSpec) -> list[_Counter]:
    """Return the counter for a spec's own rows, followed by the counter for its parent, if any."""
    row_counter = _Counter(_GroupKey(tally.table, tally.key), tally.where)
    if not tally.parent:
        return [row_counter]
    parent_table, parent_column = tally.parent
    return [
        row_counter,
        _Counter(
            _GroupKey(parent_table, (parent_column,)),
            f"{identifier(parent_column)} IS NOT NULL",
        ),
    ]


def _group_counters_by_domain(specs: Sequence[CountSpec]) -> list[list[_Counter]]:
    """Group counters into domains, each holding those that share a key or are linked by a parent reference."""
    domains: list[list[_Counter]] = []
    for counters in map(_counters_for_spec, specs):
        keys = {counter.key for counter in counters}
        overlapping_domains = [
            domain
            for domain in domains
            if any(counter.key in keys for counter in domain)
        ]
        domains = [domain for domain in domains if domain not in overlapping_domains]
        domains.append(list(dict.fromkeys(sum(overlapping_domains, counters))))
    return domains


def _key_entries_sql(
    domains: Sequence[Sequence[_Counter]], key_names: Sequence[str]
) -> dict[str, list[str]]:
    """Build, per table, the SQL struct a row emits for each key: its domain, key value and counters to increment.

    Specs without a key need no separate counters, because the pattern of predicates a row matches serves as the key.
    """
    entries_by_table = defaultdict(list)
    for domain_id, domain in enumerate(domains):
        for key in dict.fromkeys(counter.key for counter in domain):
            predicates = [
                f"({counter.where}) IS TRUE" if counter.key == key else "false"
                for counter in domain
            ]
            key_exprs = [f"string({identifier(column)})" for column in key.columns]
            if not key_exprs:
                key_exprs, predicates = [
                    " || ".join(
                        f"if({predicate}, 'y', 'n')" for predicate in predicates
                    )
                ], ["true"]
            key_fields = (
                f"{expr} AS {name}"
                for name, expr in zip_longest(
                    key_names, key_exprs, fillvalue="string(NULL)"
                )
            )
            entry = f"struct({domain_id} AS domain, {', '.join(key_fields)}, array({', '.join(predicates)}) AS met)"
            entries_by_table[key.table].append(
                f"if({' OR '.join(predicates)}, {entry}, NULL)"
            )
    return entries_by_table


def _spec_counts_sql(specs: Sequence[CountSpec], domain: Sequence[_Counter]) -> str:
    """Build a SQL array with one struct per spec in ``domain``, derived from the counters of a single key value."""
    structs = []
    for spec_index, spec in enumerate(specs):
        if _counters_for_spec(spec)[0] in domain:
            counter_index, *parent_indices = map(domain.index, _counters_for_spec(spec))
            row_count_sql = (
                f"n_{counter_index}"
                if spec.key
                else f"if(substr({unpacked('key_1')}, {counter_index + 1}, 1) = 'y', n_0, 0)"
            )
            has_parent_sql = f"n_{parent_indices[0]} > 0" if parent_indices else "false"
            structs.append(
                f"struct({spec_index} AS tally, {row_count_sql} AS _rows, {has_parent_sql} AS has_parent)"
            )
    return f"array({', '.join(structs)})"


def count_rows_per_key(
    resolve_table: TableResolver, specs: Sequence[CountSpec]
) -> DataFrame:
    """Count the matching rows for each spec and key value.

    Columns: ``key_1``, ``key_2``..., ``tally`` (the spec's index), ``_rows`` and ``has_parent``.
    The count for a spec without a key may be split across several synthetic key values.
    """
    domains = _group_counters_by_domain(specs)
    key_names = [
        f"key_{i + 1}" for i in range(max(len(spec.key) or 1 for spec in specs))
    ]
    entry_dfs = [
        resolve_table(table)
        .selectExpr(f"inline(array({', '.join(entries)}))")
        .filter("domain IS NOT NULL")
        for table, entries in _key_entries_sql(domains, key_names).items()
    ]
    n_counters = max(len(domain) if domain[0].key.columns else 1 for domain in domains)
    when_clauses = " ".join(
        f"WHEN {domain_id} THEN {_spec_counts_sql(specs, domain)}"
        for domain_id, domain in enumerate(domains)
    )
    return (
        reduce(DataFrame.union, entry_dfs)
        .select(
            "domain",
            *named_columns(**{name: packed(name) for name in key_names}),
            "met",
        )
        .groupBy("domain", *key_names)
        .agg(
            *named_columns(
                **{f"n_{i}": f"count_if(get(met, {i}))" for i in range(n_counters)}
            )
        )
        .selectExpr(*key_names, f"inline(CASE domain {when_clauses} END)")
        .filter("_rows > 0")
        .select(
            *named_columns(**{name: unpacked(name) for name in key_names}),
            "tally",
            "_rows",
            "has_parent",
        )
    )


def compute_counts(
    resolve_table: TableResolver,
    specs: Iterable[CountSpec],
    counts_cache: CountsBySpec | None = None,
) -> CountsBySpec:
    """Evaluate all specs in one Spark query, collecting at most one row per spec to the driver.

    Specs already in ``counts_cache`` are skipped, and new results are added to it in place. The cache is only valid
    for the same, unchanged tables.
    """
    counts_cache = {} if counts_cache is None else counts_cache
    uncached_specs = [spec for spec in dict.fromkeys(specs) if spec not in counts_cache]
    if not uncached_specs:
        return counts_cache
    summary_df = (
        count_rows_per_key(resolve_table, uncached_specs)
        .groupBy("tally")
        .agg(
            *named_columns(
                rows="sum(_rows)",
                keys="count(*)",
                repeated_keys="count_if(_rows > 1)",
                repeated_rows="sum(if(_rows > 1, _rows, 0))",
                orphan_rows="sum(if(has_parent, 0, _rows))",
            )
        )
    )
    counts_by_index = {
        spec_index: Counts(*counts) for spec_index, *counts in summary_df.collect()
    }
    counts_cache.update(
        {
            spec: counts_by_index.get(spec_index, Counts())
            for spec_index, spec in enumerate(uncached_specs)
        }
    )
    return counts_cache
