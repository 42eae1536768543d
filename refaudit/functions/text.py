"""Text cleaning as Column expressions: trimming, title case, flags, numbers, phones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "true" for the deletion and reward-granted flags (any case, trimmed).
TRUE_FLAG_VALUES = ["true", "1", "yes"]
# Every spelling a well-formed flag may take (any case, trimmed).
KNOWN_FLAG_VALUES = ["true", "false", "1", "0", "yes", "no", "y", "n"]

# Whole text is a decimal or exponent-form number, e.g. "1e3" or "-7.5".
_WHOLE_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# First signed decimal inside free text, e.g. "10" in "10 days" or "-5" in "-5 days".
_FIRST_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (``trim`` removes spaces only)."""
    return F.regexp_replace(_col(c).cast("string"), r"^\s+|\s+$", "")


def upper_trim(c: Column | str) -> Column:
    return F.upper(strip_ws(c))


def lower_trim(c: Column | str) -> Column:
    return F.lower(strip_ws(c))


def blank_to_null(c: Column | str) -> Column:
    s = strip_ws(c)
    return F.when(s != "", _col(c))


def title_case(c: Column | str) -> Column:
    """Capitalise each maximal run of letters; every other character is kept.

    ``12ab3cd`` gives ``12Ab3Cd`` and ``o'neil mc-DONALD`` gives ``O'Neil Mc-Donald``
    (``initcap`` only restarts after spaces). Null, and results equal to ``Nan`` or
    ``None``, become the empty string so display columns are never null.
    """
    runs = F.regexp_extract_all(_col(c).cast("string"), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.array_join(
        F.transform(
            runs,
            lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ),
        "",
    )
    return F.when(cased.isNull() | cased.isin("Nan", "None"), F.lit("")).otherwise(cased)


def parse_flag(c: Column | str) -> Column:
    """True for trimmed ``true``, ``1`` or ``yes`` in any case; anything else, null included, is false."""
    return F.coalesce(lower_trim(c).isin(TRUE_FLAG_VALUES), F.lit(False))


def is_known_flag(c: Column | str) -> Column:
    return lower_trim(c).isin(KNOWN_FLAG_VALUES)


def parse_number(c: Column | str) -> Column:
    """Number read from text: the whole trimmed text if numeric, else its first signed decimal.

    ``10 days`` is 10, ``1e3`` is 1000, ``1,000 days`` is 1, ``none`` and ``nan`` are null.
    """
    s = strip_ws(c)
    whole = F.when(s.rlike(_WHOLE_NUMBER), s.try_cast("double"))
    first = F.nullif(F.regexp_extract(s, _FIRST_DECIMAL, 0), F.lit("")).try_cast("double")
    return F.coalesce(whole, first)


def whole_days(number: Column | str) -> Column:
    """Truncate a reward value toward zero to an integer; null gives 0.

    Values beyond the INT range become its largest or smallest number.
    """
    value = _col(number)
    n = F.when(value.isNotNull(), F.greatest(F.least(value, F.lit(2.0**31 - 1)), F.lit(-(2.0**31))))
    return F.coalesce(F.when(n >= 0, F.floor(n)).otherwise(F.ceil(n)).cast("int"), F.lit(0))


def phone_key(c: Column | str) -> Column:
    """Digits of a phone number with a leading country code 62 read as 0; blank gives null.

    ``+62 812-1`` and ``08121`` share the key ``08121``.
    """
    digits = F.regexp_replace(_col(c).cast("string"), r"\D", "")
    local = F.regexp_replace(digits, r"^62", "0")
    return F.when(local != "", local)


def sentence_case(c: Column | str) -> Column:
    """Trimmed text with the first letter upper case and the rest lower (``online`` -> ``Online``)."""
    s = strip_ws(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))
