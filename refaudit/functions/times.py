"""Time parsing and wall-clock conversion as Column expressions.

Source systems export times as ISO 8601 text meaning UTC: ``2024-05-01T05:17:31Z``,
with or without milliseconds, sometimes with an explicit ``+07:00`` offset, and
sometimes junk (``""``, ``N/A``, ``0000-00-00 00:00:00``). Everything here stays
inside Spark's JVM expressions so it is whole-stage code-generated.
"""

from __future__ import annotations

import re
import zoneinfo
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time: date, 'T' or space, hh:mm[:ss[.fraction]], optional Z or +hh:mm offset.
ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"
)
_HAS_OFFSET = r"(Z|[+-]\d{2}:?\d{2})$"

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

DEFAULT_ZONE = "Asia/Jakarta"

# Start of the epoch as zone-less text, the origin wall-clock times are laid on.
_EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """ISO 8601 text to a TIMESTAMP instant; text without an offset is read as UTC.

    Blank, malformed or impossible values (``2024-02-30``, ``0000-00-00``) become null.
    The result does not depend on the session time zone.
    """
    s = F.trim(_col(c).cast("string"))
    with_zone = F.when(s.rlike(_HAS_OFFSET), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(with_zone)).cast("timestamp")


def parse_iso_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text to a DATE when it is a real calendar date, else null."""
    s = F.trim(_col(c).cast("string"))
    return F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


@lru_cache(maxsize=1)
def valid_zone_names() -> tuple[str, ...]:
    """IANA ``Area/Location`` zone names from the tz database, e.g. ``Asia/Jakarta``.

    Offsets such as ``UTC+7``, bare ``UTC`` and misspellings are not in the list.
    """
    area_location = re.compile(r"[A-Z][A-Za-z_]+(/[A-Za-z0-9_+-]+)+")
    return tuple(sorted(z for z in zoneinfo.available_timezones() if area_location.fullmatch(z)))


def is_valid_zone(zone: Column | str) -> Column:
    """True when the text is an IANA Area/Location zone name; null input gives false."""
    return F.coalesce(_col(zone).isin(list(valid_zone_names())), F.lit(False))


def to_wall_clock(ts: Column | str, zone: Column | str) -> Column:
    """Instant to TIMESTAMP_NTZ wall-clock time in a per-row zone.

    An invalid or null zone leaves the time on the UTC wall clock; a null time stays null.
    The zone's offset is applied to the instant's epoch microseconds
    (``from_utc_timestamp``) and the result is laid on a zone-less epoch, so no step
    goes through the session time zone (which would be ambiguous in its own
    daylight-saving fall-back hour). Unknown zones would raise, so they are checked first.
    """
    z = _col(zone)
    safe_zone = F.when(is_valid_zone(z), z).otherwise(F.lit("UTC"))
    shifted = F.unix_micros(F.from_utc_timestamp(_col(ts).cast("timestamp"), safe_zone))
    seconds = shifted.cast("decimal(20,0)") / F.lit(1_000_000)
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed hours from ``earlier`` to ``later`` at microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant, as a DATE."""
    return F.trunc(to_wall_clock(ts, F.lit("UTC")).cast("date"), "month")
