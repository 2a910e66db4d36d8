"""Unicode-aware trimming and name normalization for join keys."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    java_method,
    lit,
    lower,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

WHITE_SPACE = r"\p{IsWhite_Space}"

# Spark SQL has no Unicode decomposition or case folding, but ships ICU for its collations.
# Calling it with java_method keeps name matching in the JVM.
_DECOMPOSE = ("com.ibm.icu.text.Normalizer", "decompose")
_FOLD_CASE = ("com.ibm.icu.lang.UCharacter", "foldCase")


@cache
def _combining_marks() -> str:
    """Build a regex for characters with a nonzero combining class (all in Unicode planes 0-1)."""
    ranges = []
    for is_mark, run in groupby(
        range(0x20000), lambda code: unicodedata.combining(chr(code)) > 0
    ):
        if is_mark:
            code_points = list(run)
            ranges.append(f"{chr(code_points[0])}-{chr(code_points[-1])}")
    return rf"(?=\P{{ASCII}})[{''.join(ranges)}]"


@cache
def _accented_letters() -> tuple[str, str]:
    """Return accented Latin letters and their ASCII equivalents, for use with `translate`."""
    decompositions = {
        chr(code): unicodedata.normalize("NFKD", chr(code))
        for code in range(0xC0, 0x250)
    }
    ascii_mapping = {
        letter: base_letter
        for letter, (base_letter, *marks) in decompositions.items()
        if base_letter.isascii() and all(map(unicodedata.combining, marks))
    }
    return "".join(ascii_mapping), "".join(ascii_mapping.values())


def _call_icu(method: tuple[str, str], text: Column) -> Column:
    return java_method(*map(lit, method), text, lit(True))


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def plain_form(name: Column) -> Column:
    """Trim, NFKD-normalize, strip combining marks and case-fold a name, preserving inner spacing.

    Most names only need a translation table; the rest fall back to ICU via reflection. Spark treats
    java_method as non-deterministic: select this into a column before joining or grouping on it.
    """
    translated = translate(name, *_accented_letters())
    unaccented = regexp_replace(
        _call_icu(_DECOMPOSE, trimmed(name)), _combining_marks(), ""
    )
    ascii_fast_path = when(translated.rlike(r"\A[ -~]*+\z"), lower(trim(translated)))
    return ascii_fast_path.when(name.isNotNull(), _call_icu(_FOLD_CASE, unaccented))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(regexp_replace(text, f"{WHITE_SPACE}+", " "))


def city_key(name: Column) -> Column:
    """Build the city join key for lookups: the normalized name with whitespace collapsed."""
    return normalize_whitespace(plain_form(name))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Concatenate the names of true conditions in order, separated by '|'; empty if none match."""
    return concat_ws(
        "|", *(when(condition, name) for name, condition in conditions.items())
    )


def first_matching_name(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first true condition, or `default`. Null conditions count as false."""
    case_expr = F
    for name, condition in conditions.items():
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(default)


def escape_markup(text: Column) -> Column:
    """Escape `text` for use as XML or HTML element content."""
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ("\r", "&#13;"),
    ):
        text = replace(text, lit(character), lit(entity))
    return text
