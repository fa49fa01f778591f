"""Display formatting and free-text matching as built-in column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(c: Column) -> Column:
    """Whole number with a comma every three digits, minus sign kept."""
    return F.format_number(c.cast("bigint"), 0)


def percent_of_ratio(ratio: Column) -> Column:
    """Ratio as a percentage with two decimals and '%', e.g. '0.12%'.

    The ratio times 10,000 is rounded to a whole number with halves to
    even, and the result is written from that integer, so no binary
    fraction leaks into the text. A null ratio gives null.
    """
    k = F.bround(ratio * F.lit(10000.0), 0).cast("bigint")
    a = F.abs(k)
    text = F.concat(F.when(k < 0, F.lit("-")).otherwise(F.lit("")),
                    (a / 100).cast("bigint").cast("string"), F.lit("."),
                    F.lpad((a % 100).cast("string"), 2, "0"), F.lit("%"))
    return F.when(ratio.isNotNull(), text)


def death_ratio(deaths: Column, confirmed: Column) -> Column:
    """deaths / confirmed as a double, null when confirmed is 0 or null."""
    return F.when(confirmed != 0, deaths.cast("double") / confirmed.cast("double"))


def words(query: str | None) -> list[str]:
    """White-space separated words of a search query."""
    return query.split() if query else []


def contains_all_words(text: Column, query: str | None) -> Column:
    """True when every word of the query occurs in the text, ignoring case."""
    cond = F.lit(True)
    lowered = F.lower(text)
    for w in words(query):
        cond = cond & F.contains(lowered, F.lower(F.lit(w)))
    return cond


_PLACEHOLDER = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def fill_template(template: str, values: dict[str, Column]) -> Column:
    """Fill '{name}' placeholders of a text template from columns.

    The template becomes one `format_string` pattern, evaluated per row
    inside generated code. Unknown placeholders raise at once.
    """
    order: list[str] = []
    pattern = []
    for i, part in enumerate(_PLACEHOLDER.split(template)):
        if i % 2 == 0:
            pattern.append(part.replace("%", "%%"))
            continue
        if part not in values:
            raise KeyError(f"unknown placeholder {{{part}}} in template")
        order.append(part)
        pattern.append(f"%{len(order)}$s")
    return F.format_string("".join(pattern), *[values[n] for n in order])
