"""Text rules of the review jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category substrings that mark a food business; matching is case-sensitive,
# so "Seafood" qualifies and "FOOD" does not.
FOOD_TERMS = ("Food", "food", "Restaurant", "restaurant")


def city_key(city: Column) -> Column:
    """File-safe city key: every space (U+0020) removed, case kept, null stays null."""
    return F.replace(city, F.lit(" "), F.lit(""))


def folder_key(key: Column) -> Column:
    """A city key as the value in a folder name.  That can't be empty, so a key of
    no characters, or of dashes alone, gets one more dash; null stays null."""
    return F.when(key.rlike(r"^-*\z"), F.concat(key, F.lit("-"))).otherwise(key)


def key_of_folder(value: Column) -> Column:
    """The city key that ``folder_key`` turned into ``value``."""
    return F.when(value.rlike(r"^-+\z"), F.substr(value, F.lit(2))).otherwise(value)


def is_food(categories: Column, terms=FOOD_TERMS) -> Column:
    """True when some category contains one of ``terms`` (case-sensitive).

    A null list, an empty list or null elements never match; the result is a
    plain boolean (never null)."""
    def hit(c: Column) -> Column:
        cond = F.lit(False)
        for t in terms:
            cond = cond | F.coalesce(c.contains(t), F.lit(False))
        return cond
    return F.coalesce(F.exists(categories, hit), F.lit(False))


def normalize_text(text: Column) -> Column:
    """Delete every CR and LF without inserting a space, then lower-case."""
    return F.lower(F.regexp_replace(text, "[\r\n]", ""))


def one_decimal(x: Column) -> Column:
    """Decimal text with exactly one digit after the point, e.g. 4.0 or 4.5;
    null stays null."""
    return F.when(x.isNotNull(), F.format_string("%.1f", x))
