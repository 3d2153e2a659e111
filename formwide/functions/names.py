"""Classify questionnaire inputs and derive their column names."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from formwide.conventions import DETAIL_SUFFIX, MAX_NAME_LENGTH, OPTION_SEPARATOR

# Question types with predefined options.
MULTI_CHECKBOX = "cb"
SINGLE_CHOICE = "r"
SINGLE_CHECKBOX = "c"

# Variable name suffixes that mark a free-text name field, even within a choice question.
FREE_TEXT_SUFFIXES = ("nom", "name")

# Fallback label for an input with no text, code or position.
UNKNOWN_LABEL = "??"

# Abbreviations applied when a name has to be shortened.
ABBREVIATIONS = {"comportement_avec_partenaires_statut": "caps"}

# Characters reserved for a two-digit option code and the detail suffix.
RESERVED_LENGTH = len(f"{OPTION_SEPARATOR}99{DETAIL_SUFFIX}")


@dataclass(frozen=True)
class NamingRules:
    """Settings for shortening names and overriding name-based date detection."""

    max_length: int = MAX_NAME_LENGTH
    abbreviations: Mapping[str, str] = field(default_factory=ABBREVIATIONS.copy)
    date_overrides: Mapping[str, bool] = field(default_factory=dict)


def is_nominal(
    question_type: Column, text: Column, code: Column, name: Column
) -> Column:
    """Return whether an input is a selectable option rather than a free-text field."""
    is_free_text = F.lower(name).rlike(rf"(?:{'|'.join(FREE_TEXT_SUFFIXES)})\z")
    is_choice_question = question_type.isin(
        MULTI_CHECKBOX, SINGLE_CHOICE, SINGLE_CHECKBOX
    )
    return is_choice_question & (text.isNotNull() | code.isNotNull()) & ~is_free_text


def is_date(name: Column, overrides: Mapping[str, bool] | None = None) -> Column:
    """Return whether a name contains ``date``. ``overrides`` corrects misclassifications such as ``last_update``."""
    result = F.lower(name).contains("date")
    for variable, override in (overrides or {}).items():
        result = F.when(name == variable, override).otherwise(result)
    return result


def qualify_name(name: Column, code: Column, nominal: Column) -> Column:
    """Append the option code to distinguish the options of a nominal variable, e.g. ``level__2``."""
    qualified = F.concat(name, F.lit(OPTION_SEPARATOR), code.cast("string"))
    return F.when(nominal & code.isNotNull(), qualified).otherwise(name)


def abbreviate(name: Column, abbreviations: Mapping[str, str]) -> Column:
    """Replace each known phrase with its abbreviation."""
    for phrase, abbreviation in abbreviations.items():
        name = F.replace(name, F.lit(phrase), F.lit(abbreviation))
    return name


def drop_vowels(name: Column) -> Column:
    """Drop lowercase vowels that do not start a word, but never two in a row: ``faire`` becomes ``fir``."""
    return F.regexp_replace(name, "([^_])[aeiou]", "$1")


def shorten_name(name: Column, rules: NamingRules) -> Column:
    """Shorten a name that is too long to fit its suffixes. Other names are unchanged."""
    within_limit = F.char_length(name) < rules.max_length - RESERVED_LENGTH
    return F.when(within_limit, name).otherwise(
        drop_vowels(abbreviate(name, rules.abbreviations))
    )


def option_label(text: Column, code: Column, position: Column) -> Column:
    """Return an option's display text, falling back to its code and then its position."""
    return F.coalesce(
        text, code.cast("string"), position.cast("string"), F.lit(UNKNOWN_LABEL)
    )


def matches_like_prefix(name: Column, prefix: Column) -> Column:
    """Return whether ``name`` starts with ``prefix``, ignoring case. Only ``_`` and ``%`` are wildcards."""
    pattern = F.replace(F.lower(prefix), F.lit("\\"), F.lit("\\\\"))
    return F.like(F.lower(name), F.concat(pattern, F.lit("%")))


def name_stem(column_name: Column) -> Column:
    """Strip the option code and detail suffix from a column name: ``level__2_pr`` becomes ``level``."""
    return F.regexp_replace(
        column_name, rf"(?:{OPTION_SEPARATOR}[0-9]+)?(?:{DETAIL_SUFFIX})?\z", ""
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, since variable names may contain periods, spaces and quotes."""
    return "`" + name.replace("`", "``") + "`"
