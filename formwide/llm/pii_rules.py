"""PII detection rules: regex patterns that propose candidate spans, and labeling functions that vote on them.

Patterns use possessive quantifiers and lookbehind guards so they run in linear time and do not overflow the stack
on long runs. Labeling functions read a candidate's ``kind``, its ``value`` and the text ``before`` and ``after`` it.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "name", "address")


class SpanDetector(NamedTuple):
    """Proposes matches of ``pattern`` as candidates. If ``needs`` is set, texts with none of its characters are skipped.

    Matches of a ``base`` detector are accepted if well formed and dropped otherwise. Other matches are scored by votes.
    """

    kind: str
    pattern: str
    needs: str = ""
    base: bool = False


_DIGITS = "0123456789"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_HOSTNAME_CHAR = "[A-Za-z0-9-]"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"
_GROUPED_CARD = "[0-9]{4}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})"

DETECTORS = (
    SpanDetector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_HOSTNAME_CHAR}++(?:\.{_HOSTNAME_CHAR}++)++",
        "@",
        base=True,
    ),
    SpanDetector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _DIGITS, base=True),
    SpanDetector("card", r"[0-9](?:[ -]?[0-9]){15,}+", _DIGITS, base=True),
    SpanDetector("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", base=True),
    SpanDetector(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(]at[\])] ?{_HOSTNAME_CHAR}++(?:(?:\.| ?[\[(]dot[\])] ?){_HOSTNAME_CHAR}++)++",
        "[(",
    ),
    SpanDetector(
        "card", rf"(?<![0-9])(?:[0-9]{{13,19}}|{_GROUPED_CARD})(?![0-9])", _DIGITS
    ),
    SpanDetector(
        "phone",
        r"(?:\+1 ?|(?<![0-9]))(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _DIGITS,
    ),
    SpanDetector("phone", r"(?<![0-9])0[1-9](?:[ .][0-9]{2}){4}(?![0-9])", "0"),
    SpanDetector("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])", _DIGITS),
    SpanDetector(
        "name", rf"{_CAPITALISED_WORD} {_CAPITALISED_WORD}(?! \p{{Lu}}\p{{Ll}})"
    ),
    SpanDetector(
        "address", rf"(?<![0-9.-])[0-9]{{1,5}}(?: {_CAPITALISED_WORD}){{2,4}}", _DIGITS
    ),
)

# Gazetteers: common given names and surnames, place and organisation keywords, and street suffixes.
GIVEN_NAMES = (
    "Ana Anna Antonio Barbara Carlos Carmen Catherine Charles Daniel David Elizabeth Emma Hans Isabelle James Jane "
    "Jean Jennifer John José Joseph Juan Julia Klaus Laura Linda Luis Manuel Maria María Marie Mary Michael Monika "
    "Nathalie Patricia Paul Peter Philippe Pierre Richard Robert Sarah Sophie Susan Thomas Ursula William Wolfgang"
)
SURNAMES = (
    "Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer García González Johnson Jones López "
    "Martin Martínez Meyer Miller Müller Pérez Rodríguez Sánchez Schmidt Schneider Smith Taylor Williams Wilson"
)
PLACE_WORDS = "Bank City College Company County Hospital Inc Lake License Ltd New North Park San South University"
STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)


def _any_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


# The standard format of each kind.
_FORMAT_PATTERNS = {
    "email": r"@|[\[(]dot[\])]",
    "ip": r"^(?:(?:0|[1-9][0-9]{0,2})(?:\.|$)){4}",
    "card": r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
    "phone": r"^[+(0]|^[0-9]{3}([.-])[0-9]{3}\1",
    "ssn": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
}

# Common top-level domains, private networks, card issuer prefixes and country calling codes.
_KNOWN_VALUE_PATTERNS = {
    "email": r"(?i)[^a-z](?:com|de|edu|es|fr|gov|net|org|uk)$",
    "ip": r"^(?:10|192\.168)\.",
    "card": r"^(?:2[2-7]|3[47]|4|5[1-5]|6011|65)",
    "phone": r"^\+(?:1|33|34|44|49)",
    "name": "^" + _any_word_pattern(GIVEN_NAMES),
    "address": _any_word_pattern(STREET_WORDS),
}

# Keywords that typically precede each kind, or a non-PII number, in English, French, German and Spanish.
_CONTEXT_KEYWORDS = {
    "email": "contact correo courriel email mail write",
    "ip": "address client host ip server",
    "card": "amex card carte credit karte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono tél téléphone",
    "ssn": "security ssn",
    "address": "address adresse dirección lives",
}
_TITLES = (
    "dear dr frau herr madame miss mme monsieur mr mrs ms name prof señor señora sr sra"
)
_NON_PII_KEYWORDS = (
    "build invoice isbn order part ref release serial sku tracking version"
)
_UP_TO_TWO_WORDS = r"(?:\P{L}+\p{L}+){0,2}\P{L}*\z"


def is_well_formed() -> Column:
    """Return whether a base detector's match passes validation for its kind."""
    n_digits = F.length(_extract_digits())
    return _condition_by_kind(
        {
            "email": F.lit(True),
            "ip": F.col("value").rlike(
                r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}"
            ),
            "card": n_digits.between(16, 19) & _passes_luhn(_extract_digits()),
            "phone": n_digits.between(8, 15),
        }
    )


def votes() -> dict[str, Column]:
    """Return each labeling function's vote: 1 for PII, -1 for not PII, 0 to abstain."""
    kind, value, before, after = (
        F.col(name) for name in ("kind", "value", "before", "after")
    )
    is_name, is_card = kind == "name", kind == "card"
    context_patterns = {
        name: "(?iu)" + _any_word_pattern(words) + _UP_TO_TWO_WORDS
        for name, words in _CONTEXT_KEYWORDS.items()
    }
    context_patterns["name"] = (
        "(?iu)" + _any_word_pattern(_TITLES) + r"(?: is|[.:])? \z"
    )
    non_pii_pattern = "(?i)" + _any_word_pattern(_NON_PII_KEYWORDS) + _UP_TO_TWO_WORDS
    vote_exprs = {
        "regex_format": F.when(_matches_kind_pattern(value, _FORMAT_PATTERNS), 1),
        "regex_checksum": F.when(
            is_card, F.when(_passes_luhn(_extract_digits()), 1).otherwise(-1)
        ),
        "gazetteer_value": F.when(
            _matches_kind_pattern(value, _KNOWN_VALUE_PATTERNS), 1
        ).when(is_card, -1),
        "gazetteer_surname": F.when(
            is_name & value.rlike(_any_word_pattern(SURNAMES) + "$"), 1
        ),
        "gazetteer_place": F.when(
            is_name & value.rlike(_any_word_pattern(f"{PLACE_WORDS} {STREET_WORDS}")),
            -1,
        ),
        "context_cue": F.when(_matches_kind_pattern(before, context_patterns), 1),
        "context_other_number": F.when(~is_name & before.rlike(non_pii_pattern), -1),
        "context_inside_word": F.when(
            before.rlike(r"[\p{L}\p{N}_]\z") | after.rlike(r"^[\p{L}\p{N}_]"), -1
        ),
    }
    return {name: expr.otherwise(0) for name, expr in vote_exprs.items()}


def shape_features() -> list[Column]:
    """Return the features used alongside the votes, which let the classifier generalize to similar spans."""
    value, before = F.col("value"), F.col("before")
    flags = (
        F.length(value) > 15,
        before.rlike(r"[:=] ?\z"),
        before.rlike(r"(?:^|\n|[.!?] )\z"),
    )
    return [flag.cast("int") for flag in flags]


def _condition_by_kind(conditions: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("kind") == kind, condition)
            for kind, condition in conditions.items()
        ),
        F.lit(False),
    )


def _matches_kind_pattern(text: Column, patterns: Mapping[str, str]) -> Column:
    return _condition_by_kind(
        {kind: text.rlike(pattern) for kind, pattern in patterns.items()}
    )


def _extract_digits() -> Column:
    return F.regexp_replace("value", "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        F.aggregate(
            F.transform(F.reverse(F.split(digits, "")), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )
