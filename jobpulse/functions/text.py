"""Column functions for text cleaning and matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode white space plus the ASCII
# separators 0x1C-0x1F. Written with \x{..} escapes, valid in Java and RE2 regexes.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as a plain string, for character-set trimming.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                    "\u2028\u2029\u202f\u205f\u3000")

# A word character: Unicode letter, digit or underscore.
WORD_CLASS = r"[\p{L}\p{N}_]"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces too).

    A character-set trim, not a regex: it runs once per list element of every
    skills row, so it has to be cheap.
    """
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def replace_value(col: Column, old: str, new: str) -> Column:
    """Whole-value replacement; other values, null included, pass through."""
    return F.when(col == F.lit(old), F.lit(new)).otherwise(col)


def decode_with_fallback(col: Column, mapping: dict) -> Column:
    """Look a code up in ``mapping``; unknown values pass through unchanged."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), col)


def split_clean_list(col: Column, sep: str = ",") -> Column:
    """Split at every separator, strip and lower-case each piece, drop empty pieces.

    Order and repeats are kept; a null value gives an empty list.
    """
    pieces = F.split(F.coalesce(col, F.lit("")), sep, -1)
    cleaned = F.transform(pieces, lambda piece: F.lower(strip_whitespace(piece)))
    return F.filter(cleaned, lambda piece: piece != F.lit(""))


def whole_word_pattern(phrase: str) -> str:
    """Regex finding ``phrase`` with no word character directly before or after it."""
    return f"(?<!{WORD_CLASS})\\Q{phrase}\\E(?!{WORD_CLASS})"


def names_phrase(lowered: Column, phrase: str) -> Column:
    """Does already lower-cased text name ``phrase`` as a whole word or phrase.

    A plain substring test runs first; the boundary regex only runs on text that
    contains the phrase at all, which is the rare case for long descriptions.
    """
    return F.coalesce(lowered.contains(F.lit(phrase)) & lowered.rlike(whole_word_pattern(phrase)), F.lit(False))


def match_dictionary(lowered: Column, skills: list[str]) -> Column:
    """Skills named in already lower-cased text as whole words, in dictionary order, once each."""
    hits = [F.when(names_phrase(lowered, s), F.lit(s)) for s in skills]
    return F.array_compact(F.array(*hits))


def first_match_label(lowered: Column, rules: list[tuple[str, str]], default: str) -> Column:
    """Label of the first (substring, label) rule whose substring the text contains."""
    expr = None
    for substring, label in rules:
        cond = lowered.contains(F.lit(substring))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def classify_title(title: Column, rules: list[tuple[str, str]], default: str = "Other") -> Column:
    """Role group of a title: first rule whose substring the lower-cased title contains.

    Plain substring match in rule order; a null title falls to the default.
    """
    return first_match_label(F.lower(title), rules, default)


def rule_number(title: Column, rules: list[tuple[str, str]]) -> Column:
    """1-based number of the rule that decides the title, 0 when none does."""
    lowered = F.lower(title)
    expr = None
    for number, (substring, _) in enumerate(rules, start=1):
        cond = lowered.contains(F.lit(substring))
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr.otherwise(F.lit(0))


def seniority(title: Column, rules: list[tuple[str, list[str]]], default: str) -> Column:
    """Seniority level from substrings of the lower-cased title, first level wins."""
    lowered = F.lower(title)
    flat = [(substring, level) for level, subs in rules for substring in subs]
    return first_match_label(lowered, flat, default)


def plain_decimal(col: Column) -> Column:
    """The value as DOUBLE when its trimmed text is a plain decimal number, else null."""
    trimmed = strip_whitespace(col)
    return F.when(trimmed.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), trimmed.try_cast("double"))
