"""Report constants and configuration: markets, column headers and per-deployment settings."""

from __future__ import annotations

from dataclasses import dataclass

EU, USA, THA = "EU", "USA", "THA"

# The EU feed includes dates. The secondary feeds contain only IDs, so dates come from history.
MARKETS = (EU, USA, THA)
SECONDARY_MARKETS = (USA, THA)

UNKNOWN = "Unknown"
GRAND_TOTAL = "Grand Total"

# The columns of the USA cross-tab, in display order.
USA_COUNTRIES = (
    "Morocco",
    "Peru",
    "Ecuador",
    "Ghana",
    "USA",
    "China",
    "Colombia",
    "Mexico",
    "EU",
    "Turkey",
    "India",
    "Senegal",
    "Argentina",
    "Equatorial Guinea",
    "South Africa",
    "Philippines",
    "Bolivia",
    "Chile",
)


@dataclass(frozen=True)
class Settings:
    """Deployment-specific configuration.

    Attributes:
        id_headers: Accepted headers for a feed's ID column, in priority order.
        date_headers: Accepted headers for the EU feed's date column, in priority order.
        extra_date_formats: Fallback Spark date patterns, such as ``dd.MM.yyyy``, for feed dates
            that match none of the three default formats.
        segment_label: The sales group reported separately from the rest of the EU market.
        fixed_countries: The columns of the USA cross-tab.
    """

    id_headers: tuple[str, ...] = ("ICCID", "SIM_NO")
    date_headers: tuple[str, ...] = ("GA_DATE", "DATE")
    extra_date_formats: tuple[str, ...] = ()
    segment_label: str = "TLSVCAS"
    fixed_countries: tuple[str, ...] = USA_COUNTRIES
