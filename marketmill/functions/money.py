"""Money helpers. Amounts are stored as decimals, so sums, ranks and thresholds never depend on summation order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from marketmill.functions.sql import identifier

MONEY_TYPE = "decimal(18,2)"


def to_cents(amount: str) -> str:
    """Convert an amount to integer cents."""
    return f"bigint(({amount}) * 100)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two amounts or counts, returning the nearest double; null when ``denominator`` is 0."""
    return f"try_divide(double(({numerator}) * 100), double(({denominator}) * 100))"


def total(amount: str) -> str:
    """Sum amounts with 18-digit precision, which Spark and Parquet store as a plain 64-bit integer."""
    return f"cast(sum({amount}) AS {MONEY_TYPE})"


def mean_amount(amount: str) -> str:
    """Average amounts, avoiding the rounding to six places that a decimal ``avg`` applies."""
    return safe_divide(f"sum({amount})", f"count({amount})")


def cast_money_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, as the last step before results leave the warehouse."""
    columns = [
        (identifier(field.name), isinstance(field.dataType, DecimalType))
        for field in df.schema
    ]
    if not any(is_money for _, is_money in columns):
        return df
    return df.selectExpr(
        *(
            f"double({name}) AS {name}" if is_money else name
            for name, is_money in columns
        )
    )
