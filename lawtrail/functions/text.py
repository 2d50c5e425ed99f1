"""Column expressions for white space, digits, fingerprints and Arabic normalisation.

Everything here returns a Spark ``Column`` built from JVM-side functions, so it
stays inside whole-stage code generation.  Regular expressions are written for
Java's engine; ``(?d)`` (UNIX_LINES) is used wherever ``.``, ``^`` or ``$``
appear, so that only a line feed ends a line and a carriage return is an
ordinary character, as in the crawled texts.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when stripping or matching: the set of
# characters for which Python's str.isspace() is true (ASCII controls 9-13 and
# 28-31, space, NEL, no-break space and the Unicode space separators).
WS_CHARS = (
    r"\t\n\x0B\f\r\x1C-\x1F \u0085\u00A0\u1680\u2000-\u200A"
    r"\u2028\u2029\u202F\u205F\u3000"
)
WS = f"[{WS_CHARS}]"
NOT_WS = f"[^{WS_CHARS}]"
_WHITE_SPACE = "".join(chr(cp) for cp in range(0x10000) if chr(cp).isspace())
DIGIT = r"\p{Nd}"


def _decimal_digit_table() -> tuple[str, str]:
    """Every decimal digit of the Basic Multilingual Plane and its ASCII value."""
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()


def ascii_digits(col: Column) -> Column:
    """Rewrite decimal digits of any script (Arabic-Indic and others) as ASCII digits."""
    return F.translate(col, _DIGITS_FROM, _DIGITS_TO)


def to_int(col: Column) -> Column:
    """Integer value of a run of decimal digits in any script; NULL when unreadable."""
    return ascii_digits(col).try_cast("int")


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode, carriage returns included).

    A regular expression would test every character of a long text. So would a trim at the end, which is left out for texts
    that end visibly. The last character is looked for in the last three bytes, the most that one of white space takes.
    """
    blank_end = F.lit(_WHITE_SPACE).contains(F.right(F.substring(col.cast("binary"), -3, 3).cast("string"), F.lit(1)))
    return F.when(blank_end, F.btrim(col, F.lit(_WHITE_SPACE))).otherwise(F.ltrim(col, F.lit(_WHITE_SPACE)))


def holds(col: Column, words: str) -> Column:
    """Whether a long text contains ``words``, which may hold no signs of regular expressions.

    As a regular expression, plain words are searched for in leaps; ``contains`` compares at every byte, and half the
    bytes of an Arabic text are those that its letters begin with.
    """
    return col.rlike(words)


def collapse_ws(col: Column) -> Column:
    """Collapse every run of white space to one space and strip the ends."""
    return strip(F.regexp_replace(col, f"{WS}+", " "))


def normalize_for_hash(col: Column) -> Column:
    """Text as it is fingerprinted: line endings unified, line-end blanks and outer white space gone.

    NULL becomes ''; CRLF and lone CR become LF; spaces and tabs before each line
    end are removed; white space around the whole text is removed.
    """
    t = F.coalesce(col, F.lit(""))
    # Looking for a carriage return is far cheaper than replacing what is not there.
    t = F.when(t.contains("\r"), F.replace(F.replace(t, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))).otherwise(t)
    blanks = t.contains(" \n") | t.contains("\t\n")
    return strip(F.when(blanks, F.regexp_replace(t, "[ \t]+(?=\n)", "")).otherwise(t))


def fingerprint(col: Column) -> Column:
    """Lower-case hex SHA-256 of the normalised text (line endings and line-end blanks ignored)."""
    return F.sha2(normalize_for_hash(col), 256)


# Arabic diacritics removed before rule matching: Quranic annotation signs
# U+0610-061A, harakat U+064B-065F, superscript alef U+0670 and small high
# signs U+06D6-06ED.
ARABIC_DIACRITICS = r"[\u0610-\u061A\u064B-\u065F\u0670\u06D6-\u06ED]"


def normalize_arabic(col: Column) -> Column:
    """Remove Arabic diacritics and collapse runs of spaces and tabs to one space.

    Hamza forms, tatweel, line breaks, no-break spaces and digits are kept.
    """
    return F.regexp_replace(F.regexp_replace(col, ARABIC_DIACRITICS, ""), "[ \t]+", " ")
