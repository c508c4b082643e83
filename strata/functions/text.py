"""Text cleaning: trimming, case folding, synonym maps and missing labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label for a missing descriptive value in the gold layer.
MISSING_LABEL = "NÃO INFORMADO"
# Label the logistics feed uses for a missing carrier name (unaccented).
MISSING_CARRIER_LABEL = "NAO INFORMADO"

# Brazilian state spellings seen in the sources, mapped to the unaccented full
# name (client dimension).  Keys are the output; values the accepted spellings
# after upper-casing.
STATE_NAME_SPELLINGS: Mapping[str, Sequence[str]] = {
    "SANTA CATARINA": ("SC", "S. CATARINA", "STA CATARINA", "SANTA CATARINA"),
    "PARANA": ("PR", "PARANÁ", "PARANA"),
    "RIO DE JANEIRO": ("RJ", "RIO DE JANEIRO"),
    "MINAS GERAIS": ("MG", "MINAS GERAIS"),
    "SAO PAULO": ("SP", "SÃO PAULO", "SAO PAULO"),
}

# The same spellings mapped to the two-letter state code (region dimension).
STATE_CODE_SPELLINGS: Mapping[str, Sequence[str]] = {
    "SC": ("SANTA CATARINA", "STA CATARINA", "S. CATARINA", "SC"),
    "SP": ("SAO PAULO", "SÃO PAULO", "SP"),
    "RJ": ("RIO DE JANEIRO", "RJ"),
    "MG": ("MINAS GERAIS", "MG"),
    "PR": ("PARANÁ", "PARANA", "PR"),
}

# Sales region names mapped to their short codes; each code maps to itself.
REGION_CODE_SPELLINGS: Mapping[str, Sequence[str]] = {
    "S": ("SUL", "S"),
    "N": ("NORTE", "N"),
    "NE": ("NORDESTE", "NE"),
    "SE": ("SUDESTE", "SE"),
    "CO": ("CENTRO-OESTE", "CO"),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip surrounding space characters, keeping case (IDs such as product codes)."""
    return F.trim(_col(c))


def normalize(c: Column | str) -> Column:
    """Trim surrounding spaces, then upper-case; accents and inner spaces stay."""
    return F.upper(F.trim(_col(c)))


def canonicalize(
    c: Column | str, spellings: Mapping[str, Sequence[str]], trim_first: bool = False
) -> Column:
    """Map known spellings to a canonical value; anything else is normalised.

    By default the lookup is on the upper-cased but *untrimmed* value, so a
    padded spelling such as ``' sp '`` falls through to plain normalisation;
    ``trim_first=True`` trims before the lookup.
    """
    c = _col(c)
    key = normalize(c) if trim_first else F.upper(c)
    expr = None
    for value, accepted in spellings.items():
        cond = key.isin(*accepted)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return normalize(c) if expr is None else expr.otherwise(normalize(c))


def state_to_name(c: Column | str, trim_first: bool = False) -> Column:
    """State spelling to the unaccented full state name."""
    return canonicalize(c, STATE_NAME_SPELLINGS, trim_first)


def state_to_code(c: Column | str, trim_first: bool = False) -> Column:
    """State spelling to the two-letter code."""
    return canonicalize(c, STATE_CODE_SPELLINGS, trim_first)


def region_to_code(c: Column | str, trim_first: bool = False) -> Column:
    """Sales region name or code to the short region code."""
    return canonicalize(c, REGION_CODE_SPELLINGS, trim_first)


def canonicalize_contains(c: Column | str, needle: str, value: str) -> Column:
    """Any value containing ``needle`` (any case) becomes ``value``; others are normalised."""
    c = _col(c)
    return F.when(F.upper(c).contains(needle), F.lit(value)).otherwise(normalize(c))


def fill_null(c: Column | str, label: str = MISSING_LABEL) -> Column:
    """NULL becomes ``label``; blanks are left alone."""
    return F.coalesce(_col(c), F.lit(label))


def label_missing(c: Column | str, label: str = MISSING_LABEL) -> Column:
    """Trim, then map NULL and empty text to ``label``."""
    t = F.trim(_col(c))
    return F.coalesce(F.nullif(t, F.lit("")), F.lit(label))
