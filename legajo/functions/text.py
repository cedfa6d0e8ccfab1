"""Text helpers: white-space stripping, tax-ID normalisation and accent folding."""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, newline, vertical tab, form feed and carriage return: the ASCII white space
# that Python's str.strip() removes.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces and tabs included); plain ``trim`` keeps tabs."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def normalize_rut(c: Column) -> Column:
    """Tax ID as filed: every '.' removed, then surrounding white space stripped; case kept."""
    return strip_ws(F.replace(c, F.lit("."), F.lit("")))


@functools.lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Characters whose NFD form, without combining marks, is one other character.

    Built from the Unicode database for the Basic Multilingual Plane, so 'ñ' maps to
    'n' and 'É' to 'E'.  Characters that decompose to marks only are deleted (they
    come last in the source string, with no replacement).  Characters decomposing to
    several base characters (Hangul syllables) have no single-character image and are
    left as they are.
    """
    src, dst, deleted = [], [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base = "".join(x for x in nfd if unicodedata.category(x) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
        elif not base:
            deleted.append(ch)
    return "".join(src) + "".join(deleted), "".join(dst)


def fold_accents(c: Column) -> Column:
    """Strip surrounding white space, decompose (NFD) and drop combining marks; keep case.

    Plain ASCII text (as many bytes as characters) has nothing to fold, so only the
    rest pays for the translation and the mark removal.
    """
    src, dst = _fold_table()
    stripped = strip_ws(c)
    folded = F.regexp_replace(F.translate(stripped, src, dst), r"\p{Mn}+", "")
    return F.when(F.octet_length(stripped) == F.length(stripped), stripped).otherwise(folded)


def has_check_digit(rut: Column) -> Column:
    """Whether a normalized tax ID is digits, '-' and their right check digit; null gives false.

    The digits are weighted 2 to 7 from the right, over and over; 11 minus the sum modulo 11 is the
    check digit, with 0 for 11 and K, of either case, for 10.
    """
    digits = F.reverse(F.substring_index(rut, "-", 1))
    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda acc, i:
                        acc + F.substring(digits, i + 1, F.lit(1)).cast("int") * (i % 6 + 2))
    right = F.substring(F.lit("0K987654321"), total % 11 + 1, F.lit(1))
    return F.when(rut.rlike(r"^[0-9]+-[0-9Kk]\z"), F.upper(F.substring_index(rut, "-", -1)) == right).otherwise(False)
