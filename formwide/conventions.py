"""Constants shared by the study database, the delivered files and downstream analyses."""

from dataclasses import dataclass

# Questionnaire IDs in the ``form_types`` table.
BASELINE = 1
FOLLOW_UP = 3
LABORATORY = 5
HISTORY = 11

# Visit schedule, in months since enrolment.
BASELINE_MONTH = 0
SCHEDULED_MONTHS = tuple(range(3, 37, 3))
RETENTION_MONTH = 24

# Sentinel values that staff enter for "refused" and "does not know".
MISSING_CODES = (-1, 999)

# File format of a delivered extract.
ENCODING = "ISO-8859-1"
SEPARATOR = ";"
SEPARATOR_SUBSTITUTE = "|"
LEADING_COLUMNS = ("idsubj", "date_formulaire", "mois_visite")
TERMINATOR = "FIN"

# Column name format: ``<variable>__<option code>_pr``.
OPTION_SEPARATOR = "__"
DETAIL_SUFFIX = "_pr"
MAX_NAME_LENGTH = 64

# Subject IDs have six digits. The all-zero ID is a placeholder for the header row.
SUBJECT_ID_PATTERN = "[0-9]{6}"
PLACEHOLDER_SUBJECT = "000000"

# Matches any non-empty ID, including screening numbers in any format.
ANY_ID_PATTERN = "(?s).+"


@dataclass(frozen=True)
class Dialect:
    """Delimiter and encoding settings for delivered files, for recipients who need a non-default format.

    Attributes:
        separator: Field delimiter: ``;``, ``,`` or ``|``.
        substitute: Replacement for the delimiter when it occurs inside a field.
        encoding: ``ISO-8859-1`` (text is transliterated) or ``UTF-8`` (lossless).
    """

    separator: str = SEPARATOR
    substitute: str = SEPARATOR_SUBSTITUTE
    encoding: str = ENCODING

    def __post_init__(self) -> None:
        if self.separator not in (";", ",", "|") or self.separator in self.substitute:
            raise ValueError(
                f"cannot separate fields by {self.separator!r} and replace it by {self.substitute!r}"
            )
        if self.encoding not in (ENCODING, "UTF-8"):
            raise ValueError(f"cannot write {self.encoding}")
