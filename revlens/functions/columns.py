"""Scalar Column expressions.

Each helper returns a ``pyspark.sql.Column`` so callers compose them inside
``select``/``withColumn`` and Catalyst keeps them in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.schema import TOPICS

# Characters for which Python's str.isspace() holds: ASCII controls tab to
# carriage return, the separators U+001C to U+001F, space, U+0085, U+00A0,
# U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A well-formed translation reply: '[EN: ', a non-empty text without square
# brackets (line breaks allowed), ']' and at most one final line feed.
VALID_TRANSLATION = r"\A\[EN: [^\[\]]+\]\n?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentiment(score="score") -> Column:
    """Positive above 3 stars, Neutral at 3, Negative otherwise (null included)."""
    s = _col(score)
    return (F.when(s > 3, F.lit("Positive"))
            .when(s == 3, F.lit("Neutral"))
            .otherwise(F.lit("Negative")))


def month_start(ts) -> Column:
    """First day of the timestamp's month, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def bucket(ts, period: str) -> Column:
    """Report bucket of a timestamp or date.

    ``day`` is the date, ``week`` the Sunday closing its Monday-to-Sunday
    week, ``month`` the last day of its month.
    """
    d = F.to_date(_col(ts))
    if period == "day":
        return d
    if period == "week":
        return F.next_day(F.date_sub(d, 1), "Sun")
    if period == "month":
        return F.last_day(d)
    raise ValueError(f"unknown period {period!r}")


def growth(cur, prev, on_zero: str = "inf") -> Column:
    """Percentage change ``(cur / prev - 1) * 100`` with the report's edge rules.

    The first bucket (no previous) and 0 to 0 give 0, x to 0 gives -100 and
    0 to a positive value gives +infinity, or null with ``on_zero="null"``.
    Written with ``when`` so no division by zero reaches ANSI arithmetic.
    """
    if on_zero not in ("inf", "null"):
        raise ValueError(f"unknown on_zero {on_zero!r}")
    c, p = _col(cur).cast("double"), _col(prev).cast("double")
    return (F.when(p.isNull(), F.lit(0.0))
            .when((p == 0) & (c == 0), F.lit(0.0))
            .when(p == 0, F.lit(float("inf") if on_zero == "inf" else None).cast("double"))
            .otherwise((c / p - 1.0) * 100.0))


def round_half_even(x, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, ties to even, as ``rint(x * 10^d) / 10^d``."""
    scale = float(10 ** digits)
    return F.rint(_col(x) * scale) / scale


def strip_whitespace(x) -> Column:
    """Strip leading and trailing Unicode white space (Python ``str.strip``)."""
    return F.btrim(_col(x), F.lit(WHITESPACE))


def clean_translation(x="content_english") -> Column:
    """Display form of a stored translation.

    Removes every '[', then 'EN:', then ']', then '"', anywhere in the text,
    in that order, and strips outer white space.
    """
    c = _col(x)
    for token in ("[", "EN:", "]", '"'):
        c = F.replace(c, F.lit(token), F.lit(""))
    return strip_whitespace(c)


def is_valid_translation(x="content_english") -> Column:
    """True when a reply has exactly the requested ``[EN: text]`` form."""
    return _col(x).rlike(VALID_TRANSLATION)


def normalize_topic(x="topic", topics=TOPICS, unmatched: str | None = None) -> Column:
    """First listed topic contained in the reply (case-sensitive); else ``unmatched``, or the reply if that is None."""
    c = _col(x)
    expr = None
    for t in topics:
        expr = (F.when(c.contains(t), F.lit(t)) if expr is None
                else expr.when(c.contains(t), F.lit(t)))
    return expr.otherwise(c if unmatched is None else F.when(c.isNotNull(), F.lit(unmatched)))


def installs_label(x="installs") -> Column:
    """Install label with ',' instead of '.' as the thousands separator."""
    return F.translate(_col(x), ".", ",")


def thousands_label(x) -> Column:
    """Integer written with ',' between groups of three digits."""
    return F.format_number(_col(x), 0)
