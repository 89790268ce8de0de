"""Invoice-time parsing and elapsed whole days.

Invoice times arrive as text in one of two layouts and carry no time zone:

* ``M/d/yyyy H:mm``, month first, as the shop system prints it (``3/5/2023 8:22``);
* ``yyyy-MM-dd HH:mm:ss``, ISO style (``2023-03-05 08:22:00``).

A text that fits neither layout, or names no real time (month 13, day 0,
minute 61, empty text), parses to NULL. Whether that is an error depends on
the job: the feature jobs fail on such a line when it has a customer, the
ingest job sends it to quarantine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted invoice-time layouts, in Spark datetime-pattern syntax:
# month-first shop-system text, then ISO text.
INVOICE_TIME_FORMATS = ("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss")


def _parse_one(text: Column, fmt: str, zone_safe: bool) -> Column:
    probe = F.try_to_timestamp(text, F.lit(fmt))
    if zone_safe:
        # Parse straight to a zone-free value; the probe only guards against
        # the ANSI error for text that does not fit.
        return F.when(probe.isNotNull(), F.to_timestamp_ntz(text, F.lit(fmt)))
    # In a UTC session the session-zone parse and the cast back are exact, so
    # one parse suffices.
    return probe.cast("timestamp_ntz")


def parse_invoice_time(text: Column | str, zone_safe: bool = False) -> Column:
    """Parse invoice-time text into ``timestamp_ntz``; NULL when it is not a time.

    The layout is picked by the presence of ``/`` so each row is parsed once.
    ``zone_safe=True`` gives the same values in a session whose zone has
    daylight saving, at the cost of a second parse of valid rows.
    """
    text = F.col(text) if isinstance(text, str) else text
    month_first, iso = INVOICE_TIME_FORMATS
    return F.when(text.contains("/"), _parse_one(text, month_first, zone_safe)).otherwise(
        _parse_one(text, iso, zone_safe)
    )


def invalid_time_text(text: Column | str, parsed: Column | str) -> Column:
    """True where there is time text but it did not parse."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.col(parsed) if isinstance(parsed, str) else parsed
    return text.isNotNull() & parsed.isNull()


def require_valid_time(
    text: Column | str,
    parsed: Column,
    applies: Column | None = None,
    what: str = "invoice_date",
) -> Column:
    """``parsed``, but fail the job on a row whose text is present and invalid.

    ``applies`` selects the rows that must carry a valid time (lines with a
    customer). The condition is part of the expression itself, so it holds
    even where the optimizer evaluates a pushed-down filter on this column
    before the row filter. The check is a ``raise_error`` inside generated
    code and stops the job at the first bad row.
    """
    text_col = F.col(text) if isinstance(text, str) else text
    bad = invalid_time_text(text_col, parsed)
    if applies is not None:
        bad = F.coalesce(applies, F.lit(False)) & bad
    return F.when(
        bad,
        F.raise_error(F.concat(F.lit(f"invalid {what} on an identified line: "), text_col)),
    ).otherwise(parsed)


def ntz_literal(value) -> Column:
    """A zone-free timestamp literal from a datetime or ISO text.

    Built from text, so neither the Python process zone nor the session zone
    shifts it.
    """
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down, as int.

    This counts elapsed time, not calendar midnights: 90 days and 23 hours is
    90. ``datediff`` would say 91.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    # On zone-free values the microsecond difference involves no time zone.
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")
