"""Parameters shared by every job: the focus geography, quality floor and report settings."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class PanelConfig:
    """Everything a run needs besides its input and output paths.

    The focus metro is named twice because the zip file and the metro files spell metros
    differently: zips carry the long form (``Harlow Bay-Kestrel Point-Marrowfield, RX``),
    which is matched by ``focus_prefix``; metro files carry the short form, matched exactly by
    ``focus_metro_name``.
    """

    focus_state: str = "RX"
    focus_prefix: str = "Harlow Bay"
    focus_metro_name: str = "Harlow Bay, RX"
    national_name: str = "Nationwide"
    # Values at or below the floor are data errors and are dropped before any window or median.
    floor: float = 10000.0
    # Year-over-year compares with the value this many rows earlier; the trailing mean spans
    # this many rows.
    lag: int = 12
    rolling_rows: int = 12
    # Peer group for the growth rank: the largest metros by distinct zip count.
    top_n: int = 50
    # Accuracy of the mergeable quantile sketch behind approximate medians (rank error 1/accuracy).
    median_accuracy: int = 10000
    tolerance: float = 0.01
    swing_limit: float = 0.60
    # Months whose national median is recomputed from the raw file as a reconciliation.
    spot_months: tuple[str, ...] = ("2010-06-30", "2020-06-30", "2026-06-30")
    # Boom multiples: value in base_month against the latest value.
    base_month: str = "2012-01-31"
    tier_edges: tuple[float, float] = (150000.0, 300000.0)
    multiple_thresholds: tuple[float, float] = (3.0, 4.0)
    # One county highlighted in the snapshot and the filtered view.
    area_state: str = "RX"
    area_county: str = "Alderwick County"
    as_of: str | None = None

    def with_(self, **changes) -> "PanelConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = PanelConfig()
