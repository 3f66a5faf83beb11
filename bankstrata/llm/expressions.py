"""SQL expression builders shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from bankstrata.functions.sql import literal

SPACES = r"\x20\x09-\x0D"
WORD = f"[^{SPACES}]+"


def regexp_matches(text: str, pattern: str) -> str:
    """Build an expression that extracts all regex matches in order. Null text yields no matches."""
    return f"regexp_extract_all(coalesce({text}, ''), {literal(pattern)}, 0)"


def word_count(text: str) -> str:
    return f"CAST(size({regexp_matches(text, WORD)}) AS bigint)"


def let(body: str, **bindings: str) -> str:
    """Wrap `body` in named bindings that are each evaluated once. Later bindings may reference earlier ones.

    Spark re-evaluates every expression inside a lambda for each element, even if it does not depend on the element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def double(value: float) -> str:
    return f"{float(value)!r}D"


def double_array(values: Iterable[float]) -> str:
    return f"array({', '.join(map(double, values))})"


def quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"
