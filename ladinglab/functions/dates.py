"""Mixed-format date parsing and date arithmetic independent of the session time zone."""

from ladinglab.functions.expressions import full_match, literal

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Two-digit years at or above the pivot map to the 1900s; the rest map to the 2000s.
CENTURY_PIVOT = 70

_ASCII_SPACE = literal(" \t\n\x0b\f\r")
_YEAR = "(?!0000)[0-9]{4}"
_SHORT_YEAR = "[0-9]{2}"
_DAY_OR_MONTH = "[0-9]{1,2}+"
_YEAR_FIRST = f"{_YEAR}-{_DAY_OR_MONTH}-{_DAY_OR_MONTH}"
_MONTH_FIRST = f"{_DAY_OR_MONTH}/{_DAY_OR_MONTH}/(?:{_YEAR}|{_SHORT_YEAR})"
_DAY_FIRST = f"{_DAY_OR_MONTH}-[A-Za-z]{{3}}-{_SHORT_YEAR}"
_SECONDS_PER_DAY = 86400


def _expand_trailing_year(text: str, separator: str) -> str:
    year = f"substring_index({text}, '{separator}', -1)"
    return f"lpad({year}, 4, if({year} >= '{CENTURY_PIVOT}', '19', '20'))"


def parse_date(text: str) -> str:
    """Parse `2021-06-02`, `6/2/2021`, `6/2/21` or `2-Jun-21`; return null for any other format.

    The string is normalized to year-month-day and cast once. Trying each format in turn with
    `try_to_date` would throw and catch an exception for every failed attempt.
    """
    text = f"btrim({text}, {_ASCII_SPACE})"
    month_and_day = f"replace(substring_index({text}, '/', 2), '/', '-')"
    month = f"find_in_set(lower(substr({text}, -6, 3)), '{','.join(MONTHS)}')"
    day = f"substring_index({text}, '-', 1)"
    return f"""try_cast(CASE
        WHEN {full_match(text, _YEAR_FIRST)} THEN {text}
        WHEN {full_match(text, _MONTH_FIRST)}
            THEN concat_ws('-', {_expand_trailing_year(text, "/")}, {month_and_day})
        WHEN {full_match(text, _DAY_FIRST)}
            THEN concat_ws('-', {_expand_trailing_year(text, "-")}, {month}, {day})
    END AS date)"""


def month_start(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'month')"


def month_number(date: str) -> str:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return f"(year({date}) * 12 + month({date}) - 1)"


def year_and_month(date: str) -> str:
    """Return a YYYYMM month key such as 202106, or 0 for a null date."""
    return f"bigint(coalesce(year({date}) * 100 + month({date}), 0))"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"


def utc_midnight(date: str) -> str:
    """Return the timestamp of midnight UTC at the start of a date."""
    return f"timestamp_seconds(bigint(unix_date({date})) * {_SECONDS_PER_DAY})"
