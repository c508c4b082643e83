"""Sources: landing exports, delimited text, spreadsheets and JSON dumps."""

from strata.sources.exports import EXPORT_TABLES, Exports, read_export
from strata.sources.landing import (
    REGION_COLUMNS,
    REGIONS_FILE,
    SELLER_COLUMNS,
    SELLER_FILES,
    detect_delimiters,
    read_regions_lines,
    read_seller_lines,
    split_delimited_lines,
)

__all__ = [
    "EXPORT_TABLES",
    "Exports",
    "REGION_COLUMNS",
    "REGIONS_FILE",
    "SELLER_COLUMNS",
    "SELLER_FILES",
    "detect_delimiters",
    "read_export",
    "read_regions_lines",
    "read_seller_lines",
    "split_delimited_lines",
]
