"""Compact binary encoding of ids to reduce shuffle size.

Ids make up most of the bytes shuffled by joins and distinct counts. They are often hex digests, which take twice the
space they need and which the shuffle codec can't compress. Packing converts pairs of lowercase hex digits to bytes and
leaves any other string as is; a trailing tag byte records which encoding was used. Packing is lossless: packed values
are equal exactly when the original strings are, and nulls stay null. It does not preserve sort order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketmill.functions.sql import identifier


def packed(text: str) -> str:
    """Encode a string in its packed binary form."""
    is_hex = rf"octet_length({text}) % 2 = 0 AND {text} RLIKE r'\A[0-9a-f]*+\z'"
    return f"if({is_hex}, concat(unhex({text}), X'00'), concat(binary({text}), X'01'))"


def unpacked(value: str) -> str:
    """Decode a value produced by :func:`packed` back to the original string."""
    payload = f"substr({value}, 1, length({value}) - 1)"
    return f"if(endswith({value}, X'00'), lower(hex({payload})), string({payload}))"


def compute_with_packed_ids(
    tables: Mapping[str, DataFrame],
    id_columns: Iterable[str],
    compute: Callable[[dict[str, DataFrame]], DataFrame],
) -> DataFrame:
    """Run ``compute(tables)`` with ``id_columns`` packed, then unpack them in the result.

    ``compute`` may join, group, count and select these columns, but must not rename or sort by them. A column is only
    packed if it is a string in every table that has it. Pass stored tables, as packing hides partitioning from Spark.
    """
    schemas = [dict(df.dtypes) for df in tables.values()]
    string_columns = [
        column
        for column in id_columns
        if all(schema.get(column, "string") == "string" for schema in schemas)
    ]

    def convert_ids(df: DataFrame, convert: Callable[[str], str]) -> DataFrame:
        columns = {
            column: expr(convert(identifier(column)))
            for column in string_columns
            if column in df.columns
        }
        return df.withColumns(columns) if columns else df

    return convert_ids(
        compute({name: convert_ids(df, packed) for name, df in tables.items()}),
        unpacked,
    )
