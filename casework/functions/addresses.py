"""Column expressions for normalizing addresses and account numbers and building lookup URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lpad,
    regexp_replace,
    replace,
    translate,
    trim,
    url_encode,
    when,
)

# Spelled-out street types and their postal abbreviations.
STREET_TYPES = {
    "STREET": "ST",
    "AVENUE": "AVE",
    "ROAD": "RD",
    "LANE": "LN",
    "DRIVE": "DR",
    "BOULEVARD": "BLVD",
}

ACCOUNT_DIGITS = 9

# Spark's url_encode uses HTML form encoding, which differs from path encoding in these four cases.
_FORM_TO_PATH_ENCODING = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def clean_address(address: Column | str) -> Column:
    """Uppercase ASCII letters, remove periods, normalize whitespace and abbreviate street types."""
    text = translate(address, ascii_lowercase + ".", ascii_uppercase)
    text = trim(regexp_replace(text, r"[ \t\r\n\u00A0]+", " "))
    for street_type, abbreviation in STREET_TYPES.items():
        text = regexp_replace(text, f"(?<![^ ]){street_type}(?![^ ])", abbreviation)
    return text


def clean_account(account: str) -> Column:
    """Trim and zero-pad an account number, leaving any other value unchanged."""
    digits = trim(account)
    is_number = digits.rlike(rf"\A\d{{1,{ACCOUNT_DIGITS}}}\z")
    return when(is_number, lpad(digits, ACCOUNT_DIGITS, "0")).otherwise(col(account))


def lookup_url(base_url: str, address: Column | str) -> Column:
    """Percent-encode the address as a URL path and append it to ``base_url``."""
    encoded = url_encode(address)
    for form_token, path_token in _FORM_TO_PATH_ENCODING.items():
        encoded = replace(encoded, lit(form_token), lit(path_token))
    return concat(lit(base_url), encoded)
