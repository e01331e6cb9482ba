"""A slowly changing dimension (SCD Type 2) of seller addresses, built from repeated exports of the seller file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketmill.functions.sql import named_columns, nulls_last
from marketmill.operators.staging import address_columns

_ADDRESS_COLUMNS = ("zip_code_prefix", "city", "state")
_SELLER_WINDOW = "OVER (PARTITION BY seller_id ORDER BY exported_on)"


def clean_seller_exports(exports: DataFrame) -> DataFrame:
    """Return the seller ID, export date and normalized address of each raw export row."""
    return exports.selectExpr("seller_id", "exported_on", *address_columns("seller"))


def deduplicate_seller_exports(cleaned_exports: DataFrame) -> DataFrame:
    """Deduplicate :func:`clean_seller_exports` output by seller and export, keeping the address that sorts first.

    This bounds the downstream window partitions to one row per export, however many duplicates a seller has.
    """
    return (
        cleaned_exports.groupBy("seller_id", "exported_on")
        .agg(*named_columns(address=f"min(struct({nulls_last(*_ADDRESS_COLUMNS)}))"))
        .selectExpr(
            "seller_id",
            "exported_on",
            *(f"address.{column}" for column in _ADDRESS_COLUMNS),
        )
    )


def versions(snapshots: DataFrame) -> DataFrame:
    """Build numbered address versions from :func:`deduplicate_seller_exports` of each seller's full export history."""
    address = f"struct({', '.join(_ADDRESS_COLUMNS)})"
    changes = snapshots.selectExpr(
        "*", f"{address} <=> lag({address}) {_SELLER_WINDOW} AS stayed"
    ).filter("NOT stayed")
    return changes.selectExpr(
        "seller_id",
        f"row_number() {_SELLER_WINDOW} AS version",
        *_ADDRESS_COLUMNS,
        "exported_on AS valid_from",
        f"lead(exported_on) {_SELLER_WINDOW} AS valid_to",
    )


def build_seller_history(exports: DataFrame) -> DataFrame:
    """Build one row per seller and address version, with an exclusive ``valid_to``.

    Spelling variants do not open a new version, and a seller's absence from an export does not close one.
    """
    return versions(deduplicate_seller_exports(clean_seller_exports(exports)))


def diff_seller_history(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Diff two histories of the same sellers, returning new, changed and deleted (``is_gone``) versions."""
    deleted = existing.select("seller_id", "version").subtract(
        recomputed.select("seller_id", "version")
    )
    changed = recomputed.subtract(existing.select(*recomputed.columns)).selectExpr(
        "*", "false AS is_gone"
    )
    return changed.unionByName(
        deleted.selectExpr("*", "true AS is_gone"), allowMissingColumns=True
    )
