"""Unicode-aware text helpers as native Spark column expressions.

Spark's regex shorthand classes (``\\s``, ``\\w``, ``\\d``) and ``trim`` are
ASCII-only, while directory text is Vietnamese.  These helpers spell the
Unicode classes out so that every expression stays inside the JVM.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: tab to carriage return, U+001C-U+001F, U+0085 and every
# space, line and paragraph separator.
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
# Characters that count as part of a word: letters, numbers and underscore.
WORD = r"\p{L}\p{N}_"

_STRIP = rf"^{WS}+|{WS}+\z"
_BLANK = rf"^{WS}*\z"


def text(c: Column | str) -> Column:
    """The column as a string with NULL read as ''."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def strip(c: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; NULL gives ''."""
    return F.regexp_replace(text(c), _STRIP, "")


def blank(c: Column | str) -> Column:
    """True when the value is NULL, '' or only Unicode whitespace."""
    return text(c).rlike(_BLANK)


def filled(c: Column | str) -> Column:
    """True when the value holds something besides whitespace."""
    return ~blank(c)


def collapse_whitespace(c: Column | str) -> Column:
    """Replace each run of Unicode whitespace by one space."""
    return F.regexp_replace(text(c), rf"{WS}+", " ")


def _latin_fold_table() -> tuple[str, str]:
    """Precomposed Latin letters with diacritics and their base letters.

    Built from the Unicode decomposition of the Latin blocks: a letter whose
    canonical decomposition is one letter followed only by combining
    marks maps to that letter in lower case.  The stroke letters đ and Đ have
    no decomposition and are added by hand.
    """
    source, target = [], []
    blocks = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]
    for lo, hi in blocks:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            nfd = unicodedata.normalize("NFD", ch)
            base, marks = nfd[:1], nfd[1:]
            if (
                marks
                and base.isalpha()
                and all(unicodedata.combining(m) for m in marks)
            ):
                source.append(ch)
                target.append(base.lower())
    source += ["đ", "Đ"]
    target += ["d", "d"]
    return "".join(source), "".join(target)


_FOLD_FROM, _FOLD_TO = _latin_fold_table()


def fold_accents(c: Column | str) -> Column:
    """Lower-case, accent-free copy of a text, for matching field labels.

    Latin letters lose their diacritics (precomposed or combining), đ becomes
    d and a no-break space becomes a space.  Other scripts are unchanged.
    """
    lowered = F.lower(text(c))
    mapped = F.translate(lowered, _FOLD_FROM, _FOLD_TO)
    unmarked = F.regexp_replace(mapped, r"(\p{IsLatin})\p{M}+", "$1")
    return F.regexp_replace(unmarked, "\u00a0", " ")
