"""Clean-up of lookup tables and checkout forms. Row-wise projections only:
no shuffle, and each works unchanged on a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardscreen.functions.text import col_of, form_trim, full_match, nz, remove_dashes, strip_card_separators
from cardscreen.schemas import TRANSACTION_FIELDS

# Form input patterns of the checkout page; an empty field passes.
FORM_PHONE = r"[0-9]{3}-[0-9]{3}-[0-9]{4}"
FORM_EMAIL = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}"
FORM_EXPIRY = r"[0-9]{2}/[0-9]{2}"

SHIPPING_FROM_BILLING = {
    "shipping_address": "billing_address",
    "shipping_address2": "billing_address2",
    "shipping_city": "billing_city",
    "shipping_country": "billing_country",
    "shipping_state": "billing_state",
    "shipping_zip": "billing_zip",
}


def normalize_card_number(c: Column | str) -> Column:
    """Card number without white space or dashes; other characters stay."""
    return strip_card_separators(c)


def normalize_expiry_value(c: Column | str) -> Column:
    """``M/D/YYYY`` to ``MM/YY`` (the day is dropped); ``NN/NN`` is kept;
    anything else becomes NULL."""
    v = col_of(c)
    mdy = r"^([0-9]{1,2})/[0-9]{1,2}/[0-9]{2}([0-9]{2})\z"
    return (
        F.when(v.rlike(mdy), F.concat(F.lpad(F.regexp_extract(v, mdy, 1), 2, "0"), F.lit("/"), F.regexp_extract(v, mdy, 2)))
        .when(v.rlike(r"^[0-9]{2}/[0-9]{2}\z"), v)
        .otherwise(F.lit(None).cast("string"))
    )


def credit_value(c: Column | str) -> Column:
    """Integer credit score when the trimmed text is 1 to 9 ASCII digits,
    else NULL (``720 (est)``, ``n/a``, empty)."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(r"^[0-9]{1,9}\z"), t.try_cast("int"))


def normalize_card_numbers(cards: DataFrame) -> DataFrame:
    return cards.withColumn("card", normalize_card_number("card"))


def normalize_expiry(cards: DataFrame) -> DataFrame:
    return cards.withColumn("expiration", normalize_expiry_value("expiration"))


def normalize_phones(df: DataFrame) -> DataFrame:
    """Remove dashes, and only dashes, from the phone column."""
    return df.withColumn("phone", remove_dashes("phone"))


def normalize_checkout(checkouts: DataFrame) -> DataFrame:
    """Trim raw form fields as the browser does and build the billing name.

    NULL becomes ''; the billing name is trimmed first name, a space, trimmed
    last name (two empty names give ' '). The same-address flag is copied.
    """
    text = [f for f in TRANSACTION_FIELDS if f != "billing_name"]
    return checkouts.select(
        "checkout_id",
        *[form_trim(f).alias(f) for f in text[:6]],
        F.concat(form_trim("first_name"), F.lit(" "), form_trim("last_name")).alias("billing_name"),
        *[form_trim(f).alias(f) for f in text[6:]],
        "billing_is_shipping",
    )


def default_shipping(checkouts: DataFrame) -> DataFrame:
    """Shipping takes the billing address where the flag is true or NULL (the
    form's default); where it is false, shipping is kept as entered."""
    same = F.coalesce(F.col("billing_is_shipping"), F.lit(True))
    return checkouts.withColumns(
        {ship: F.when(same, F.col(bill)).otherwise(F.col(ship)) for ship, bill in SHIPPING_FROM_BILLING.items()}
    )


def form_check(c: Column | str, pattern: str) -> Column:
    """Form validity: empty passes, otherwise the whole value must match."""
    return (nz(c) == "") | full_match(c, pattern)


def form_ok() -> Column:
    """All three form checks pass on the raw fields."""
    return form_check("phone", FORM_PHONE) & form_check("email", FORM_EMAIL) & form_check("expiration", FORM_EXPIRY)


def audit_form_formats(checkouts: DataFrame) -> DataFrame:
    """Raw phone, email and expiry against the form's input patterns."""
    phone = form_check("phone", FORM_PHONE)
    email = form_check("email", FORM_EMAIL)
    expiry = form_check("expiration", FORM_EXPIRY)
    return checkouts.select(
        "checkout_id",
        phone.alias("phone_ok"),
        email.alias("email_ok"),
        expiry.alias("expiry_ok"),
        (phone & email & expiry).alias("form_ok"),
    )
