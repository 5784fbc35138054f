"""Text cleaning and number parsing as JVM-side column expressions.

Sheet cells arrive as typed text.  Keys are compared after stripping
*Unicode* white space (tabs, no-break spaces, ideographic spaces ...), which
``F.trim`` does not do: it only strips the ASCII space.  ``F.btrim`` with the
full set of white-space characters does.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Python's ``str.isspace`` treats as white space.
UNICODE_WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

_WS_CLASS = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in UNICODE_WHITESPACE) + "]"

# A metric cell is a number when its trimmed text is an optional sign and
# ASCII digits with an optional point and exponent, or inf / infinity in any
# case.  Everything else ("1,200", "50%", "1:30", "NaN", "n/a") counts as 0.
NUMBER_PATTERN = r"(?i)[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf|infinity)"


def whole_cell(pattern: str) -> str:
    """A pattern for cells whose trimmed text is ``pattern``, which becomes group 1."""
    return f"^{_WS_CLASS}*({pattern}){_WS_CLASS}*$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Strip Unicode white space at both ends; null becomes ''."""
    return F.btrim(F.coalesce(col_of(c), F.lit("")), F.lit(UNICODE_WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for null and for text of Unicode white space alone."""
    return ~F.coalesce(col_of(c), F.lit("")).rlike("[^" + _WS_CLASS[1:])


def _numeric_value(c: Column | str) -> Column:
    """The number of a cell under NUMBER_PATTERN, else null.

    Spark's cast reads a few texts more (``NaN``, ``1d``, hex floats) and is slow
    where it fails, so it runs on numbers only.  Bare ones, as most are, need no
    trimming.
    """
    text = col_of(c)
    bare = F.when(text.rlike(r"^[0-9]+(?:\.[0-9]+)?\z"), text.try_cast("double"))
    return bare.when(text.rlike(whole_cell(NUMBER_PATTERN)), clean_text(text).try_cast("double"))


def is_numeric_text(c: Column | str) -> Column:
    """True when the trimmed text reads as a number under the metric rule."""
    return _numeric_value(c).isNotNull()


def to_metric(c: Column | str) -> Column:
    """Parse a metric cell: its number when it is one, else 0.0 (never null)."""
    return F.coalesce(_numeric_value(c), F.lit(0.0))


def nan_to_zero(c: Column) -> Column:
    """Sums that met +inf and -inf become NaN; the reports show those as 0."""
    return F.nanvl(c, F.lit(0.0))


def status_key(c: Column | str) -> Column:
    """Attendance status as compared: trimmed, lower-cased, null as ''."""
    return F.lower(clean_text(c))


def is_active_status(c: Column | str, inactive=("", "unavailable")) -> Column:
    """A day counts as present unless its status is in the inactive set.

    The set is compared trimmed and lower-cased, so 'Leave', 'Absent', '0'
    and 'unavailable today' are all present under the default set.
    """
    keys = sorted({str(s).strip().lower() for s in inactive})
    return ~status_key(c).isin(keys)


def fold_name(c: Column | str) -> Column:
    """Name key for matching people: trimmed, case-folded, inner runs of white space as one space."""
    return F.regexp_replace(F.replace(F.lower(clean_text(c)), F.lit("ß"), F.lit("ss")), _WS_CLASS + "+", " ")
