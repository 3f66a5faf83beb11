"""SQL expressions for validating and cleaning strings. "Space" means U+0020 only, not tabs or line breaks."""

from __future__ import annotations

from collections.abc import Mapping

from bankstrata.functions.sql import literal
from bankstrata.model.codes import MIN_EMAIL_LENGTH, NOT_AVAILABLE


def blank_to_null(column: str) -> str:
    """Trim surrounding spaces and convert empty strings to null."""
    return f"if(trim({column}) = '', NULL, trim({column}))"


def is_blank(column: str) -> str:
    """Check whether the value is empty or contains only spaces; null for null input."""
    return f"(trim({column}) = '')"


def is_missing(column: str) -> str:
    return f"({column} IS NULL OR {is_blank(column)})"


def is_padded(column: str) -> str:
    return f"({column} <> trim({column}))"


def lacks_prefix(column: str, prefix: str) -> str:
    """Check for a missing prefix. Null input yields null, so a missing key is not also reported as malformed."""
    return f"(NOT startswith({column}, {literal(prefix)}))"


def is_valid_key(column: str, prefix: str) -> str:
    """Check that the key is non-null and starts with `prefix`. The result is never null."""
    return f"coalesce(startswith({column}, {literal(prefix)}), false)"


def matches(column: str, pattern: str) -> str:
    """Check that the entire value, including any trailing newline, matches the regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({column} RLIKE {literal(anchored_pattern)})"


def stored_length(column: str) -> str:
    """Return the length in code points, excluding trailing spaces."""
    return f"length(rtrim({column}))"


def fill_not_available(column: str) -> str:
    return f"coalesce({column}, {literal(NOT_AVAILABLE)})"


def full_name(first_name: str, last_name: str) -> str:
    """Concatenate the first and last name with a space, treating nulls as empty strings."""
    return f"concat(coalesce({first_name}, ''), ' ', coalesce({last_name}, ''))"


def expand_code(column: str, labels: Mapping[str, str]) -> str:
    """Map a code to its label, ignoring case and padding. Unmapped values are only trimmed."""
    when_clauses = " ".join(
        f"WHEN {literal(code)} THEN {literal(label)}" for code, label in labels.items()
    )
    return f"CASE upper(trim({column})) {when_clauses} ELSE trim({column}) END"


def standardise_phone(column: str) -> str:
    return fill_not_available(f"nullif(upper({column}), 'UNKNOWN')")


def digits_to_int(column: str) -> str:
    """Parse up to nine ASCII digits as an integer, returning null for any other value."""
    return f"CASE WHEN {matches(f'trim({column})', '[0-9]{1,9}')} THEN try_cast({column} AS int) END"


def has_email_shape(column: str) -> str:
    """Check that the value contains an '@' with a '.' somewhere after it."""
    return f"({column} LIKE '%@%.%')"


def is_short_email(column: str) -> str:
    return f"({stored_length(column)} < {MIN_EMAIL_LENGTH})"


def repair_email(column: str, domain: str) -> str:
    """Restore a missing '@' or top-level domain in an address known to be at `domain`; null if too short to be valid."""
    organisation, _, tld = domain.rpartition(".")
    with_at_sign = f"replace(translate({column}, ' ', '@'), {literal(domain)}, {literal('@' + domain)})"
    has_tld = f"contains({column}, {literal(organisation + '.')})"
    with_tld = f"if({has_tld}, {column}, concat({column}, {literal('.' + tld)}))"
    return f"CASE WHEN NOT {is_short_email(column)} THEN if(contains({column}, '@'), {with_tld}, {with_at_sign}) END"
