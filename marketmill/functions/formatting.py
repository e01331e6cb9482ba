"""Format numbers for display. Rounding is half-up, and nulls stay null."""

from marketmill.functions.sql import literal


def _cast_to_decimal(value: str) -> str:
    return f"cast({value} AS decimal(30,10))"


def format_amount(value: str, currency: str) -> str:
    """Format an amount as whole currency units with thousands separators, e.g. ``R$ 1,234``."""
    return f"concat({literal(currency + ' ')}, format_number(round({_cast_to_decimal(value)}), 0))"


def format_percent(fraction: str) -> str:
    """Format a fraction as a percentage, e.g. ``4.0%``."""
    return f"concat(string(round({_cast_to_decimal(fraction)} * 100, 1)), '%')"


def format_days(days: str) -> str:
    """Format a duration in days to one decimal place, e.g. ``9.5``."""
    return f"string(round({_cast_to_decimal(days)}, 1))"
