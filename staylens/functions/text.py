"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalise_code(code: Column | str) -> Column:
    """Trimmed, upper-cased code; null when missing or empty after trimming."""
    cleaned = F.upper(_strip(_col(code)))
    return F.when(cleaned != "", cleaned)


def normalise_tier(tier: Column | str) -> Column:
    """Trimmed label with only its first letter upper-case ('GOLD ' -> 'Gold')."""
    cleaned = F.lower(_strip(_col(tier)))
    titled = F.concat(F.upper(F.substring(cleaned, 1, 1)), F.substring(cleaned, 2, 1 << 30))
    return F.when(cleaned != "", titled)


def quote_name(name: str) -> str:
    """Back-quote a column name so dots and spaces in it resolve literally."""
    return "`" + name.replace("`", "``") + "`"
