"""Business settings. The defaults target a Brazilian marketplace operating from 2016 to 2018."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, is_dataclass, replace
from datetime import date
from decimal import Decimal
from pathlib import Path


@dataclass(frozen=True)
class BoundingBox:
    """The country's bounding box, in degrees. Bounds are inclusive."""

    south: float = -34
    north: float = 6
    west: float = -74
    east: float = -34


@dataclass(frozen=True)
class MonthWindow:
    """The first and last month of the reporting window, which excludes sparse months at both ends of the data."""

    first: date = date(2017, 1, 1)
    last: date = date(2018, 8, 1)


@dataclass(frozen=True)
class FailureTolerance:
    """Data quality thresholds: a failed check is an error if it exceeds both limits, and a warning otherwise."""

    rows: int = 20
    share: Decimal = Decimal("0.05")

    def exceeded_by(self, failure_count: int, row_count: int) -> bool:
        return failure_count > self.rows and failure_count > self.share * row_count


@dataclass(frozen=True)
class Settings:
    """Marketplace-specific configuration for the pipeline."""

    bounds: BoundingBox = BoundingBox()
    window: MonthWindow = MonthWindow()
    allowance: FailureTolerance = FailureTolerance()
    calendar_start: date = date(2016, 1, 1)
    calendar_end: date = date(2019, 1, 1)
    top_products: int = 50
    core_months: int = 6
    head_share: Decimal = Decimal("0.8")
    payment_tolerance: Decimal = Decimal("1.00")
    min_orders: int = 90_000
    max_orders: int = 120_000
    currency: str = "R$"
    train_before: date = date(2018, 5, 1)
    forecast_from: date = date(2018, 7, 30)

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Read overrides from a TOML file. Unknown keys are rejected."""
        overrides = tomllib.loads(
            Path(path).read_text(encoding="utf-8"), parse_float=Decimal
        )
        for name, value in overrides.items():
            default = getattr(cls, name, None)
            if is_dataclass(default):
                overrides[name] = replace(default, **value)
        return cls(**overrides)


DEFAULTS = Settings()
