"""Column expressions that prepare feed rows for display."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default card colours by lower-cased category, and the colour for any other
# category (the feed's own `technology` and `general` fall back to it).
DEFAULT_PALETTE = {
    "health": "#1abc9c",
    "sports": "#e74c3c",
    "politics": "#3498db",
    "tech": "#9b59b6",
    "entertainment": "#f39c12",
    "business": "#2ecc71",
    "science": "#e67e22",
    "world": "#34495e",
    "finance": "#16a085",
    "education": "#8e44ad",
}
DEFAULT_COLOR = "#95a5a6"

NO_DESCRIPTION = "No description available"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000


def time_ago(published: Column, as_of: Column) -> Column:
    """Age as '<H>h <M>m ago'; hours never roll into days.

    H and M floor, so an article one minute in the future reads '-1h 59m ago'.
    Integer microsecond arithmetic keeps the result exact. Null in, null out.
    """
    age = F.unix_micros(as_of) - F.unix_micros(published)
    within_hour = F.pmod(age, F.lit(_MICROS_PER_HOUR))
    hours = ((age - within_hour) / _MICROS_PER_HOUR).cast("long")
    minutes = (within_hour / _MICROS_PER_MINUTE).cast("long")  # non-negative, so the cast floors
    return F.when(
        age.isNotNull(),
        F.concat(hours.cast("string"), F.lit("h "), minutes.cast("string"), F.lit("m ago")),
    )


def category_color(
    category: Column, palette: Mapping[str, str] | None = None, default: str = DEFAULT_COLOR
) -> Column:
    """Colour of a category, looked up by its lower-cased name."""
    palette = DEFAULT_PALETTE if palette is None else palette
    pairs = [F.lit(x) for key, value in palette.items() for x in (key, value)]
    lookup = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
    return F.coalesce(F.try_element_at(lookup, F.lower(category)), F.lit(default))


_HEX6 = r"^[0-9a-fA-F]{6}$"


def normalize_color(color: Column) -> Column:
    """'#rrggbb' in lower case, or null when the colour is not six hex digits.

    Leading and trailing white space and any leading '#' characters are dropped first.
    """
    digits = F.regexp_replace(F.regexp_replace(color, r"(?U)^\s+|\s+$", ""), r"^#+", "")
    return F.when(digits.rlike(_HEX6), F.concat(F.lit("#"), F.lower(digits)))


def darken_color(color: Column, amount: int = 40) -> Column:
    """Subtract `amount` from each RGB channel, floored at 0, as lower-case '#rrggbb'.

    Null when the colour is not valid (see normalize_color).
    """
    normal = normalize_color(color)

    def channel(start: int) -> Column:
        value = F.conv(F.substring(normal, start, 2), 16, 10).cast("int")
        return F.greatest(F.lit(0), value - F.lit(amount))

    return F.when(
        normal.isNotNull(),
        F.format_string("#%02x%02x%02x", channel(2), channel(4), channel(6)),
    )


def category_label(category: Column) -> Column:
    return F.upper(category)


def description_or_default(description: Column, default: str = NO_DESCRIPTION) -> Column:
    """Null or empty description becomes the default text; white space is kept."""
    return F.coalesce(F.nullif(description, F.lit("")), F.lit(default))


def html_escape(text: Column) -> Column:
    """Escape & < > " ' for HTML; null becomes ''."""
    escaped = F.coalesce(text, F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        escaped = F.replace(escaped, F.lit(raw), F.lit(entity))
    return escaped


def safe_link(url: Column) -> Column:
    """The url when it is an http(s) link in any letter case, else null."""
    return F.when(F.lower(url).startswith("http://") | F.lower(url).startswith("https://"), url)
