"""Rule sets: the patterns, weights and threshold of the screening score.

Two rule sets ship with the package:

* ``COMPAT`` (the default) keeps the verdicts of the long-standing screening
  rules, oddities included, so results stay comparable with earlier
  verdicts: the checksum doubles the even digit positions counted from the
  left, CVV and zip are range-checked as integers (so ``033`` fails and
  ``0123`` passes), any character may separate expiry month and year, and a
  card counts as expired from the second day of its expiry month.
* ``STANDARD`` applies the textbook form of each check: separators are
  stripped from the card, the real Luhn check is used, CVV and zip must be
  exactly 3 and 5 digits, expiry must be ``MM/YY`` and is valid through the
  last day of its month, and credit scores above 850 earn nothing.

Every pattern must match the whole value; NULL is read as ``''``.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Order of the gate checks; the first one that fails names ``fail_reason``.
GATE_CHECKS = ("card", "cvv", "address", "state", "country", "zip", "expiry")


@dataclass(frozen=True)
class RuleSet:
    """Patterns and weights of one rule set. Patterns are Java regexes."""

    name: str
    # card: the pattern is tested on the raw value (compat) or on the value
    # with white space and '-' removed (standard, ``strip_card``).
    card_pattern: str
    strip_card: bool
    # compat checksum doubles d2, d4, ..., d16 of the last 16 digits
    even_position_checksum: bool
    cvv_pattern: str
    address_pattern: str
    zip_pattern: str
    expiry_pattern: str
    # True: valid through the last day of the month; False: only on day 1
    expiry_through_month_end: bool
    phone_pattern: str
    credit_above_850_points: int
    base_score: int = 80
    name_points: int = 5
    phone_points: int = 5
    email_points: int = 5
    country_mismatch_points: int = -5
    chargeback_penalty: int = -10
    criminal_penalty: int = -10
    valid_threshold: int = 80


COMPAT = RuleSet(
    name="compat",
    card_pattern=r"\+?0*[1-9][0-9]{15}",
    strip_card=False,
    even_position_checksum=True,
    cvv_pattern=r"\+?0*[1-9][0-9]{2}",
    address_pattern=r"[0-9]* [^ ]+ [^ ]+ (N|NE|E|SE|S|SW|W|NW) *",
    zip_pattern=r"\+?0*[1-9][0-9]{4}",
    expiry_pattern=r"(0[1-9]|1[0-2]).[0-9]{2}",
    expiry_through_month_end=False,
    phone_pattern=r"\+?0*[1-9][0-9]{9}",
    credit_above_850_points=4,
)

STANDARD = RuleSet(
    name="standard",
    card_pattern=r"[0-9]{16}",
    strip_card=True,
    even_position_checksum=False,
    cvv_pattern=r"[0-9]{3}",
    address_pattern=r"[0-9]+( [^ ]+){2,}",
    zip_pattern=r"[0-9]{5}",
    expiry_pattern=r"(0[1-9]|1[0-2])/[0-9]{2}",
    expiry_through_month_end=True,
    phone_pattern=r"[0-9]{10}",
    credit_above_850_points=0,
)

RULE_SETS = {"compat": COMPAT, "standard": STANDARD}

# Credit bands of the extended score: (lowest credit, points), tested in order
# after the 550..850 band, which earns 5.
CREDIT_BANDS = ((500, 4), (450, 3), (400, 2), (350, 1))


def rule_set(rules: RuleSet | str) -> RuleSet:
    """Resolve a rule set given by name or object."""
    if isinstance(rules, RuleSet):
        return rules
    try:
        return RULE_SETS[rules]
    except KeyError:
        raise ValueError(f"unknown rule set {rules!r}; use 'compat' or 'standard'") from None


def resolve_as_of(as_of: _dt.date | str | None) -> _dt.date:
    """The business date that expiry is compared with.

    ``None`` means today's date in UTC, read once when the job is built, so a
    long-running stream keeps one date for its whole run.
    """
    if as_of is None:
        return _dt.datetime.now(_dt.timezone.utc).date()
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))
