"""Text clean-up expressions. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space (space, tab, LF, CR, form feed, vertical tab) and '-':
# the separators people type inside card numbers.
CARD_SEPARATORS = r"[ \t\n\r\f\x0B-]"

# What a browser's String.trim() removes: ASCII white space, line and
# paragraph separators, the byte-order mark and every Unicode space
# separator (no-break space included).
_FORM_SPACE = r"[\t\n\x0B\f\r\x{FEFF}\x{2028}\x{2029}\p{Zs}]"
FORM_TRIM = rf"^{_FORM_SPACE}+|{_FORM_SPACE}+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nz(c: Column | str) -> Column:
    """NULL read as the empty string, as the rules require."""
    return F.coalesce(col_of(c), F.lit(""))


def full_match(c: Column | str, pattern: str, dotall: bool = False) -> Column:
    """True when the whole value matches ``pattern``; NULL is tested as ''.

    ``\\z`` anchors at the true end: ``$`` would also accept a final newline.
    """
    flags = "(?s)" if dotall else ""
    return nz(c).rlike(f"{flags}^(?:{pattern})\\z")


def strip_card_separators(c: Column | str) -> Column:
    """Card number with ASCII white space and dashes removed; NULL stays NULL."""
    return F.regexp_replace(col_of(c), CARD_SEPARATORS, "")


def card_key(c: Column | str) -> Column:
    """Join key of a card number: separators removed, empty turned into NULL
    so that it never matches."""
    stripped = strip_card_separators(c)
    return F.when(stripped != "", stripped)


def remove_dashes(c: Column | str) -> Column:
    """Value with every '-' removed and nothing else changed."""
    return F.translate(col_of(c), "-", "")


def form_trim(c: Column | str) -> Column:
    """Leading and trailing white space removed, Unicode spaces included;
    NULL becomes ''."""
    return F.regexp_replace(nz(c), FORM_TRIM, "")


def ascii_digits(c: Column | str) -> Column:
    """Only the ASCII digits of a value, in order."""
    return F.regexp_replace(nz(c), "[^0-9]", "")
