"""Grammar for validating the CSV records of shipment lines.

A field is either unquoted, with no quotes, commas or line breaks, or fully quoted, with embedded
quotes doubled.
"""

from ladinglab.functions.expressions import full_match, literal
from ladinglab.schema import LINE_COLUMNS

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long input.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?>{_QUOTED}|[^",\r\n]*+)'
_OTHER_FIELDS = rf"(?:,{_FIELD}){{{len(LINE_COLUMNS) - 1}}}+"
_INTEGER = r" *+[+-]?\d++ *+"
_ID = f'(?:{_INTEGER}|"{_INTEGER}")?'


def line_id(record: str) -> str:
    """Parse the first field as a bigint; return null if it is non-numeric or overflows."""
    return f"""try_cast(replace(substring_index({record}, ',', 1), '"') AS bigint)"""


def _has_valid_id(record: str) -> str:
    return f"(startswith({record}, ',') OR {line_id(record)} IS NOT NULL)"


def is_loadable(record: str) -> str:
    """Check that a record has the expected field count and starts with a valid or null id."""
    return f"({full_match(record, _ID + _OTHER_FIELDS)} AND {_has_valid_id(record)})"


def field_count(record: str) -> str:
    """Return the number of fields, or null if the quoting is malformed."""
    delimiter_count = (
        f"regexp_count(regexp_replace({record}, {literal(_QUOTED)}, ''), ',')"
    )
    return f"if({full_match(record, f'{_FIELD}(?:,{_FIELD})*+')}, {delimiter_count} + 1, NULL)"


def opening_line_field_count(line: str) -> str:
    """Count fields in a line that starts a record and ends inside quotes; null otherwise."""
    has_id = f"{full_match(line, f'(?s){_ID},.*+')} AND {_has_valid_id(line)}"
    closed_line = f"""({line} || '"')"""
    return f"if({has_id}, {field_count(closed_line)}, NULL)"


def continuation_line_field_count(line: str) -> str:
    """Count new fields in a line that starts and ends inside quotes; null if it is malformed."""
    quoted_line = f"""('"' || {line} || '"')"""
    return f"""if(contains({line}, '"'), {field_count(quoted_line)} - 1, 0)"""


def closing_line_field_count(line: str) -> str:
    """Count fields in a line that starts inside quotes and ends a record; null otherwise."""
    return field_count(f"""('"' || {line})""")
