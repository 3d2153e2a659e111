"""Clean and convert answer text. Every regex here runs in time linear in the input length."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from formwide.conventions import ENCODING, Dialect

# Escape sequences for characters that would break a line-oriented file. The backslash must come first.
CONTROL_ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}

# Latin-1 transliterations of typographic characters that are common in French text.
LATIN1_REPLACEMENTS = {
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
    "–": "-",
    "—": "-",
    "…": "...",
    "œ": "oe",
    "Œ": "OE",
    "€": "EUR",
}


def _replace_each(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def null_to_empty(value: Column) -> Column:
    """Cast a value to string, replacing null with the empty string."""
    return F.coalesce(value.cast("string"), F.lit(""))


def is_blank(text: Column) -> Column:
    """Return whether a string is empty or contains only spaces."""
    return F.trim(text) == ""


def escape_separator(text: Column, dialect: Dialect = Dialect()) -> Column:
    """Replace the field delimiter with its substitute so the value is parsed as a single field."""
    return _replace_each(text, {dialect.separator: dialect.substitute})


def escape_controls(text: Column) -> Column:
    """Escape backslashes, tabs and line breaks so the value stays on one line."""
    return _replace_each(text, CONTROL_ESCAPES)


def unescape_controls(text: Column) -> Column:
    """Reverse :func:`escape_controls`."""
    # Use ``\/`` as a placeholder for an escaped backslash so it cannot form an escape sequence with the next letter.
    replacements = {r"\\": r"\/", r"\t": "\t", r"\n": "\n", r"\r": "\r", r"\/": "\\"}
    return F.when(text.contains("\\"), _replace_each(text, replacements)).otherwise(
        text
    )


def strip_prompts(text: Column) -> Column:
    """Remove "please specify" prompts such as `` (précisez)``. Unclosed prompts are kept."""
    # The second alternative consumes an unclosed prompt, which would otherwise be rescanned from each "(pr".
    return F.regexp_replace(text, r"(?<! ) *+\([Pp]r[^)]*+\)|(\([Pp]r[^)]*+\z)", "$1")


def strip_trailing_colon(text: Column) -> Column:
    """Remove one trailing colon and its surrounding spaces."""
    return F.regexp_replace(text, r"(?<! ) *+: *+\z", "")


def clean_text(text: Column, dialect: Dialect = Dialect()) -> Column:
    """Make a text fit for one field of a delimited file: ``Autre (précisez) :`` gives ``Autre``."""
    cleaned = strip_trailing_colon(
        strip_prompts(escape_controls(escape_separator(text, dialect)))
    )
    return F.when(text.rlike(rf"[{dialect.separator}\\\t\n\r(:]"), cleaned).otherwise(
        text
    )


def to_latin1(text: Column) -> Column:
    """Transliterate a string to Latin-1, replacing unmappable characters with ``?``."""
    converted = F.regexp_replace(
        _replace_each(text, LATIN1_REPLACEMENTS), r"[^\x00-\xFF]", "?"
    )
    return F.when(F.octet_length(text) > F.char_length(text), converted).otherwise(text)


def count_unconvertible(text: Column) -> Column:
    """Count the characters that :func:`to_latin1` replaces with ``?``."""
    return F.regexp_count(text, F.lit(rf"[^\x00-\xFF{''.join(LATIN1_REPLACEMENTS)}]"))


def export_text(text: Column, dialect: Dialect = Dialect()) -> Column:
    """Prepare a string for export: sanitize it, then transliterate it if the output encoding is Latin-1."""
    cleaned = clean_text(text, dialect)
    return to_latin1(cleaned) if dialect.encoding == ENCODING else cleaned


def normalize_text(text: Column) -> Column:
    """Normalize a string for comparison by stripping accents, lowercasing and trimming. Null becomes ``''``.

    Spark has no function for canonical decomposition, so non-ASCII strings use its bundled ICU library via reflection.
    Spark treats such calls as non-deterministic, so select the result before using it as a grouping or join key.
    """
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    decomposed = F.reflect(
        normalizer, F.lit("decompose"), null_to_empty(text), F.lit(False)
    )
    unaccented = F.when(
        F.octet_length(text) > F.char_length(text),
        F.regexp_replace(decomposed, r"\p{M}", ""),
    )
    return F.trim(F.lower(unaccented.otherwise(null_to_empty(text))))
