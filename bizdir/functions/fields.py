"""Field extraction and cleaning rules, as Spark column expressions.

Each function maps a column to a column, so the same rule serves a whole
table column and an element inside an array lambda.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bizdir.functions.text import WORD, WS, collapse_whitespace, strip, text

# Separator between the tax ID and the name in a listing link title.
TITLE_SEPARATOR = " - "
# Tax-code label and everything after it (Mã số thuế, any case, spaced).
TAX_TAIL = rf"(?s)[Mm][AaÃã]{WS}*[Ss][OoỐố]{WS}*[Tt][Hh][Uu][EeẾế]{WS}*:.*"
# Leading address label such as "Địa chỉ:" (anything up to the first colon).
ADDRESS_LABEL = rf"^[^{WORD}]*[ĐđDd][^:]*:{WS}*"
# A phone number: 0 followed by eight or nine decimal digits.
PHONE = r"0\p{Nd}{8,9}"
# A plain-text email address.
EMAIL = rf"[{WORD}.+-]+@[{WORD}-]+\.[{WORD}.]+"
# A stand-alone year from 1900 to 2099.
YEAR = rf"(?<![{WORD}])(?:19|20)\p{{Nd}}{{2}}(?![{WORD}])"
# Two or more hex byte pairs, ASCII whitespace allowed around and between.
HEX_BYTES = r"^\s*(?:[0-9A-Fa-f]{2}\s*){2,}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tax_id_from_title(title: Column | str) -> Column:
    """Text before the first ' - ' of a link title, stripped; '' without one."""
    t = text(title)
    return F.when(
        F.instr(t, TITLE_SEPARATOR) > 0,
        strip(F.substring_index(t, TITLE_SEPARATOR, 1)),
    ).otherwise(F.lit(""))


def is_valid_tax_id(tax_id: Column | str) -> Column:
    """A usable key has at least ten characters; no digit or checksum test."""
    return F.length(text(tax_id)) >= 10


def clean_address(raw: Column | str) -> Column:
    """Cut the tax-code tail, drop a leading address label, tidy whitespace."""
    no_tail = F.regexp_replace(text(raw), TAX_TAIL, "")
    no_label = F.regexp_replace(no_tail, ADDRESS_LABEL, "")
    tidy = strip(collapse_whitespace(no_label))
    return F.replace(tidy, F.lit(" ,"), F.lit(","))


def detail_link(href: Column | str) -> Column:
    """The relative link with every '/' removed from both ends."""
    return F.btrim(text(href), F.lit("/"))


def detail_url(href: Column | str, base: str) -> Column:
    """Detail page URL: base + '/' + link; '' when there is no link."""
    return F.when(text(href) == "", F.lit("")).otherwise(F.concat(F.lit(base + "/"), detail_link(href)))


def extract_phone(c: Column | str) -> Column:
    """First phone-like number of a text; '' if none."""
    return F.regexp_extract(text(c), PHONE, 0)


def normalize_phone(c: Column | str) -> Column:
    """Digits only; a leading 84 of an 11-digit number becomes 0; keep 9 or 10
    digits starting with 0, else ''."""
    digits = F.regexp_replace(text(c), r"\P{Nd}", "")
    local = F.when(
        (F.length(digits) == 11) & digits.startswith("84"),
        F.concat(F.lit("0"), F.substr(digits, F.lit(3))),
    ).otherwise(digits)
    ok = F.length(local).isin(9, 10) & local.startswith("0")
    return F.when(ok, local).otherwise(F.lit(""))


def extract_email(c: Column | str) -> Column:
    """First plain-text email address, lower-cased; '' if none."""
    return F.lower(F.regexp_extract(text(c), EMAIL, 0))


def decode_email(c: Column | str) -> Column:
    """Decode an obfuscated email: the first byte is XORed into every later
    byte, each result being one code point.  '' when malformed."""
    raw = text(c)
    hexed = F.regexp_replace(raw, r"\s", "")
    n = F.floor(F.length(hexed) / 2).cast("int")
    key = F.conv(F.substr(hexed, F.lit(1), F.lit(2)), 16, 10).cast("int")
    chars = F.transform(
        F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
        lambda i: F.char(
            F.conv(F.substr(hexed, i * 2 - 1, F.lit(2)), 16, 10).cast("int").bitwiseXOR(key)
        ),
    )
    decoded = strip(F.lower(F.array_join(chars, "")))
    return F.when(raw.rlike(HEX_BYTES), decoded).otherwise(F.lit(""))


def extract_year(c: Column | str) -> Column:
    """First stand-alone year 19xx or 20xx; '' if none.  No date is parsed."""
    return F.regexp_extract(text(c), YEAR, 0)


def extract_industry(c: Column | str) -> Column:
    """Text after the first colon, stripped; '' without a colon."""
    t = text(c)
    pos = F.instr(t, ":")
    return F.when(pos > 0, strip(F.substr(t, pos + 1))).otherwise(F.lit(""))


def format_timestamp(c: Column | str) -> Column:
    """A fetch time as the record's yyyy-MM-dd HH:mm:ss text, its wall clock unchanged.

    Formatting functions would read a time without a zone in the session's
    zone, which skips an hour in spring.
    """
    return F.substring(_col(c).cast("string"), 1, 19)
