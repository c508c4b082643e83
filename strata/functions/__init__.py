"""Column-level functions: each takes and returns a ``Column``."""

from strata.functions.text import (
    MISSING_CARRIER_LABEL,
    MISSING_LABEL,
    REGION_CODE_SPELLINGS,
    STATE_CODE_SPELLINGS,
    STATE_NAME_SPELLINGS,
    canonicalize,
    canonicalize_contains,
    fill_null,
    label_missing,
    normalize,
    region_to_code,
    state_to_code,
    state_to_name,
    trim_spaces,
)
from strata.functions.parse import (
    parse_comma_decimal,
    parse_date_multi,
    parse_decimal,
    parse_int,
    parse_iso_timestamp,
    parse_timestamp_multi,
)
from strata.functions.kpi import (
    date_parts,
    flag_above,
    flag_equals,
    lead_time_days,
    net_amount,
    safe_ratio,
)

__all__ = [
    "MISSING_CARRIER_LABEL",
    "MISSING_LABEL",
    "REGION_CODE_SPELLINGS",
    "STATE_CODE_SPELLINGS",
    "STATE_NAME_SPELLINGS",
    "canonicalize",
    "canonicalize_contains",
    "date_parts",
    "fill_null",
    "flag_above",
    "flag_equals",
    "label_missing",
    "lead_time_days",
    "net_amount",
    "normalize",
    "parse_comma_decimal",
    "parse_date_multi",
    "parse_decimal",
    "parse_int",
    "parse_iso_timestamp",
    "parse_timestamp_multi",
    "region_to_code",
    "safe_ratio",
    "state_to_code",
    "state_to_name",
    "trim_spaces",
]
