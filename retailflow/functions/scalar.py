"""Row-level column functions used by the cleaning steps and the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sale date is year-month-day with a four-digit year and one- or two-digit
# month and day; a bare year or year-month stands for its first day.
ISO_DATE_TEXT = r"^[0-9]{4}(-[0-9]{1,2}){0,2}$"

# Weekday names by order_dow, 0 = Sunday.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sale_date(c: Column | str) -> Column:
    """Text to date: trimmed ``yyyy[-m[m][-d[d]]]`` naming a real day, else NULL.

    The pattern check keeps other spellings (``dd/MM/yyyy``, ``yyyy/MM/dd``,
    trailing times) out; ``try_cast`` turns impossible days such as
    ``2024-02-30`` into NULL whatever the session's ANSI setting.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(ISO_DATE_TEXT), text.try_cast("date"))


def parse_slashed_date(c: Column | str) -> Column:
    """Text to date: trimmed ``d[d]/m[m]/yyyy`` or ``yyyy/m[m]/d[d]`` naming a real day, else NULL."""
    text = F.trim(_col(c).cast("string"))
    day_first = F.regexp_replace(text, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "$3-$2-$1")
    iso = F.regexp_replace(day_first, r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$", "$1-$2-$3")
    return F.when(text.contains("/"), parse_sale_date(iso))


def parse_date(c: Column | str, formats: list[str] | None = None) -> Column:
    """Text to date: ISO ``yyyy[-m[m][-d[d]]]`` by default, else the first format that parses.

    Every attempt is a ``try_to_date``, so text that fits no format is NULL.
    """
    if not formats:
        return parse_sale_date(c)
    text = F.trim(_col(c).cast("string"))
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])


def lookup(c: Column | str, mapping: dict) -> Column:
    """Map values through a literal dictionary; keys not in it give NULL."""
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def net_revenue(price: Column | str, units: Column | str, discount_pct: Column | str) -> Column:
    """price × units × (1 − discount/100), rounded half away from zero to cents.

    NULL when any input is NULL; discounts outside 0..100 are kept as given.
    """
    return F.round(_col(price) * _col(units) * (F.lit(1) - _col(discount_pct) / 100), 2)


def weekday_name(dow: Column | str) -> Column:
    """0 → Sunday … 6 → Saturday; any other value or NULL gives NULL."""
    mapping = F.create_map(*[x for i, name in enumerate(WEEKDAY_NAMES) for x in (F.lit(i), F.lit(name))])
    return F.try_element_at(mapping, _col(dow).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def sql_parse_sale_date(expr: str) -> str:
    """DuckDB SQL for :func:`parse_sale_date`."""
    t = f"trim({expr}, ' ')"
    parts = f"string_split({t}, '-')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}(-[0-9]{{1,2}}){{0,2}}') THEN "
        f"try_cast(concat_ws('-', {parts}[1], coalesce({parts}[2], '1'), coalesce({parts}[3], '1')) AS DATE) END)"
    )
