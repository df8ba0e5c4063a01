"""Date text: recognise nine written styles and rewrite them as YYYY-MM-DD.

The text is trimmed and inner whitespace runs collapse to one space. Each style
is a whole-text pattern; the first style whose pattern matches and whose parts
form a real calendar date wins. Years have four digits, days and months one or
two, the compact style exactly eight digits, and month names are English in any
case. Only built-in expressions are used, so parsing stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Style names in the order they are tried.
DATE_STYLES = [
    "y-m-d",
    "d-m-y",
    "m/d/y",
    "d/m/y",
    "Mon d y",
    "Month d y",
    "d Mon y",
    "d Month y",
    "yyyymmdd",
]

# English month abbreviations and full names, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

_D = "([0-9]{1,2})"
_Y = "([0-9]{4})"
_W = "([A-Za-z]+)"

# (style, whole-text pattern, group of year, group of month, group of day, month names or None)
_STYLE_RULES = [
    ("y-m-d", rf"\A{_Y}-{_D}-{_D}\z", 1, 2, 3, None),
    ("d-m-y", rf"\A{_D}-{_D}-{_Y}\z", 3, 2, 1, None),
    ("m/d/y", rf"\A{_D}/{_D}/{_Y}\z", 3, 1, 2, None),
    ("d/m/y", rf"\A{_D}/{_D}/{_Y}\z", 3, 2, 1, None),
    ("Mon d y", rf"\A{_W} {_D} {_Y}\z", 3, 1, 2, MONTH_ABBREVIATIONS),
    ("Month d y", rf"\A{_W} {_D} {_Y}\z", 3, 1, 2, MONTH_NAMES),
    ("d Mon y", rf"\A{_D} {_W} {_Y}\z", 3, 2, 1, MONTH_ABBREVIATIONS),
    ("d Month y", rf"\A{_D} {_W} {_Y}\z", 3, 2, 1, MONTH_NAMES),
    ("yyyymmdd", r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", 1, 2, 3, None),
]


def clean_date_text(col: Column) -> Column:
    """Trim surrounding whitespace and collapse inner runs to one space."""
    return F.regexp_replace(F.regexp_replace(col, r"\A\s+|\s+\z", ""), r"\s+", " ")


def _month_number(names: list[str], word: Column) -> Column:
    lookup = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i + 1))])
    return F.try_element_at(lookup, F.lower(word))


def _style_date(text: Column, rule) -> Column:
    _, pattern, gy, gm, gd, names = rule
    year = F.regexp_extract(text, pattern, gy)
    day = F.regexp_extract(text, pattern, gd)
    month_raw = F.regexp_extract(text, pattern, gm)
    month = _month_number(names, month_raw).cast("string") if names else month_raw
    candidate = F.concat_ws("-", year, month, day)
    return F.when(text.rlike(pattern), F.try_to_date(candidate, "yyyy-M-d"))


def _style_dates(col: Column, cleaned: bool) -> list[Column]:
    text = col if cleaned else clean_date_text(col)
    return [_style_date(text, rule) for rule in _STYLE_RULES]


def parse_date(col: Column, cleaned: bool = False) -> Column:
    """The date written in ``col`` (DateType), or null when no style reads it.

    With ``cleaned=True``, ``col`` already went through ``clean_date_text``;
    operators do that in a column of its own so the cleaning runs once per row
    rather than once per style.
    """
    return F.coalesce(*_style_dates(col, cleaned))


def date_style_index(col: Column, cleaned: bool = False) -> Column:
    """0-based index into DATE_STYLES of the style that reads ``col``; null when none does."""
    dates = _style_dates(col, cleaned)
    expr = F.lit(None).cast("int")
    for i in reversed(range(len(dates))):
        expr = F.when(dates[i].isNotNull(), F.lit(i)).otherwise(expr)
    return expr


def valid_date_shape(col: Column) -> Column:
    """True when ``col`` is null or exactly four digits, '-', two digits, '-', two digits."""
    return col.isNull() | col.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")


_SQL_STYLES = [
    # (regex, year group, month group, day group, month names or None), in DATE_STYLES order
    ("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", 1, 2, 3, None),
    ("([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", 3, 2, 1, None),
    ("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", 3, 1, 2, None),
    ("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", 3, 2, 1, None),
    ("([A-Za-z]+) ([0-9]{1,2}) ([0-9]{4})", 3, 1, 2, MONTH_ABBREVIATIONS),
    ("([A-Za-z]+) ([0-9]{1,2}) ([0-9]{4})", 3, 1, 2, MONTH_NAMES),
    ("([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})", 3, 2, 1, MONTH_ABBREVIATIONS),
    ("([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})", 3, 2, 1, MONTH_NAMES),
    ("([0-9]{4})([0-9]{2})([0-9]{2})", 1, 2, 3, None),
]


def date_parse_sql(table: str, column: str) -> str:
    """DuckDB SQL selecting ``table``'s rows with ``_date`` (the date read) and ``_style`` (0-based).

    The same rules as ``parse_date``, written as SQL, so tests can check the
    Spark expression against an independent engine.
    """
    cleaned = f"regexp_replace(regexp_replace({column}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"
    parts = []
    for i, (regex, gy, gm, gd, names) in enumerate(_SQL_STYLES):
        y = f"TRY_CAST(regexp_extract(_c, '^{regex}$', {gy}) AS INTEGER)"
        d = f"TRY_CAST(regexp_extract(_c, '^{regex}$', {gd}) AS INTEGER)"
        if names:
            listed = ", ".join(f"'{n}'" for n in names)
            m = f"nullif(list_position([{listed}], lower(regexp_extract(_c, '^{regex}$', {gm}))), 0)"
        else:
            m = f"TRY_CAST(regexp_extract(_c, '^{regex}$', {gm}) AS INTEGER)"
        parts.append(
            f"CASE WHEN regexp_full_match(_c, '{regex}') AND {m} BETWEEN 1 AND 12 AND {d} >= 1 "
            f"AND {d} <= day(last_day(make_date({y}, least(greatest({m}, 1), 12), 1))) "
            f"THEN make_date({y}, {m}, 1) + ({d} - 1) END AS _d{i}"
        )
    dates = ", ".join(f"_d{i}" for i in range(len(_SQL_STYLES)))
    styles = " ".join(f"WHEN _d{i} IS NOT NULL THEN {i}" for i in range(len(_SQL_STYLES)))
    return (
        f"SELECT *, CAST(coalesce({dates}) AS DATE) AS _date, CASE {styles} END AS _style FROM ("
        f"SELECT *, {', '.join(parts)} FROM (SELECT *, {cleaned} AS _c FROM {table}))"
    )
