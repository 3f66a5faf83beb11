"""Regular expressions for CSV field formats."""

from __future__ import annotations

# An RFC 4180 field. Possessive quantifiers let it match text of any length without recursion.
FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
FIELD_LIST_PATTERN = f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
SINGLE_LINE_FIELD_PATTERN = r'(?:"(?:[^"\n]++|"")*+"|[^",\n]*+)'

# Formats of non-string fields. Dates must be valid calendar dates.
_MONTH_DAY_PATTERNS = (
    "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])",
    "(?:0[13-9]|1[0-2])-(?:29|30)",
    "(?:0[13578]|1[02])-31",
)
_MULTIPLE_OF_FOUR_PATTERN = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY_PATTERN = (
    f"(?:[0-9]{{2}}{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00)-02-29"
)
_DATE_PATTERN = (
    f"(?:(?!0000)[0-9]{{4}}-(?:{'|'.join(_MONTH_DAY_PATTERNS)})|{_LEAP_DAY_PATTERN})"
)
TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_POSTING_PATTERNS = {
    "boolean": "[01]",
    "int": "-?[0-9]{1,9}",
    "bigint": "-?[0-9]{1,18}",
    "date": _DATE_PATTERN,
    "timestamp_ntz": rf"{_DATE_PATTERN} {TIME_PATTERN}(?:\.[0-9]{{1,6}})?",
}

# Extracts allow each type's full range, which the cast enforces. Timestamps may be date-only or use a T separator.
_ANY_YEAR_DATE_PATTERN = "[+-]?[0-9]{4,7}-[0-9]{2}-[0-9]{2}"
_EXTRACT_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "date": _ANY_YEAR_DATE_PATTERN,
    "timestamp_ntz": rf"{_ANY_YEAR_DATE_PATTERN}(?:[ T]{TIME_PATTERN}(?:\.[0-9]{{1,6}}0*)?)?",
}


def get_posting_pattern(data_type: str) -> str:
    """Return the regex for values of a non-string type in a posting file."""
    if data_type.startswith("decimal"):
        precision, scale = map(
            int, data_type.removeprefix("decimal(").removesuffix(")").split(",")
        )
        return rf"-?[0-9]{{1,{precision - scale}}}(?:\.[0-9]{{1,{scale}}})?"
    return _POSTING_PATTERNS[data_type]


def get_extract_pattern(data_type: str) -> str:
    """Return the regex for values of a non-string type in an extract."""
    return _EXTRACT_PATTERNS.get(data_type) or get_posting_pattern(data_type)


def build_field_pattern(value_pattern: str) -> str:
    """Build a regex for a field that is empty or matches `value_pattern`, with or without quotes."""
    return f'(?:{value_pattern}|"{value_pattern}")?'
