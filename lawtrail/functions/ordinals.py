"""Canonical Arabic titles of numbered articles and chapters.

An article numbered n is titled ``المادة`` + the feminine ordinal of n (1-999);
a chapter is ``الفصل`` + the masculine ordinal of n (1-99).  Compound numbers
are ``<ones> و<tens>``; above one hundred, ``<rest> بعد <hundreds>``.  The same
word lists give the written ordinals that heading patterns recognise.

The titles are plain column expressions (array lookups inside ``CASE``), so no
lookup table has to be joined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feminine ordinals 1-9 (used alone).
FEMININE_ONES = ["الأولى", "الثانية", "الثالثة", "الرابعة", "الخامسة", "السادسة", "السابعة", "الثامنة", "التاسعة"]
# Feminine ordinals 1-9 as the first part of a compound (21, 31, ...).
FEMININE_COMPOUND_ONES = ["الحادية", "الثانية", "الثالثة", "الرابعة", "الخامسة", "السادسة", "السابعة", "الثامنة", "التاسعة"]
# Feminine ordinals 10-19.
FEMININE_TEENS = [
    "العاشرة", "الحادية عشرة", "الثانية عشرة", "الثالثة عشرة", "الرابعة عشرة",
    "الخامسة عشرة", "السادسة عشرة", "السابعة عشرة", "الثامنة عشرة", "التاسعة عشرة",
]
# Tens 20-90 (the same words for both genders).
TENS = ["العشرون", "الثلاثون", "الأربعون", "الخمسون", "الستون", "السبعون", "الثمانون", "التسعون"]
# Hundreds 100-900 of feminine ordinals.
HUNDREDS = ["المائة", "المائتان", "الثلاثمائة", "الأربعمائة", "الخمسمائة", "الستمائة", "السبعمائة", "الثمانمائة", "التسعمائة"]

# Masculine ordinals 1-9 (used alone).
MASCULINE_ONES = ["الأول", "الثاني", "الثالث", "الرابع", "الخامس", "السادس", "السابع", "الثامن", "التاسع"]
# Masculine ordinals 1-9 as the first part of a compound.
MASCULINE_COMPOUND_ONES = ["الحادي", "الثاني", "الثالث", "الرابع", "الخامس", "السادس", "السابع", "الثامن", "التاسع"]
# Masculine ordinals 10-19.
MASCULINE_TEENS = [
    "العاشر", "الحادي عشر", "الثاني عشر", "الثالث عشر", "الرابع عشر",
    "الخامس عشر", "السادس عشر", "السابع عشر", "الثامن عشر", "التاسع عشر",
]

# Parts of written feminine ordinals up to 999: units that tens may follow, numbers that stand alone (10 to 19 also with
# 'عشر' for 'عشرة'), and what may follow them.
UNITS = {w: n for n, w in enumerate(FEMININE_COMPOUND_ONES, 1)}
AND_TENS = {f" و{w}": n for n, w in zip(range(20, 100, 10), TENS)}
BELOW_HUNDRED_AND_HUNDREDS = (
    {w: n for n, w in enumerate(FEMININE_ONES + FEMININE_TEENS, 1)} | {w.removesuffix("ة"): n for n, w in enumerate(FEMININE_TEENS[1:], 11)}
    | dict(zip(TENS, range(20, 100, 10))) | dict(zip(HUNDREDS, range(100, 1000, 100)))
)
AFTER_HUNDREDS = {f" بعد {w}": n for n, w in zip(range(100, 1000, 100), HUNDREDS)}

ARTICLE_WORD = "المادة"
CHAPTER_WORD = "الفصل"
PLACEHOLDER_CHAPTER_AR = "بدون فصول"
PLACEHOLDER_CHAPTER_EN = "No Chapters"


def _below_hundred(n: int, ones, compound_ones, teens) -> str:
    if n < 10:
        return ones[n - 1]
    if n < 20:
        return teens[n - 10]
    tens, unit = divmod(n, 10)
    if unit == 0:
        return TENS[tens - 2]
    return f"{compound_ones[unit - 1]} و{TENS[tens - 2]}"


def feminine_ordinal(n: int) -> str:
    """Written feminine ordinal of 1 <= n <= 999."""
    if not 1 <= n <= 999:
        raise ValueError(n)
    if n < 100:
        return _below_hundred(n, FEMININE_ONES, FEMININE_COMPOUND_ONES, FEMININE_TEENS)
    hundreds, rest = divmod(n, 100)
    if rest == 0:
        return HUNDREDS[hundreds - 1]
    return f"{feminine_ordinal(rest)} بعد {HUNDREDS[hundreds - 1]}"


def masculine_ordinal(n: int) -> str:
    """Written masculine ordinal of 1 <= n <= 99."""
    if not 1 <= n <= 99:
        raise ValueError(n)
    return _below_hundred(n, MASCULINE_ONES, MASCULINE_COMPOUND_ONES, MASCULINE_TEENS)


def heading_names(kind: str, upto: int = 30) -> dict[str, int]:
    """Written ordinals 1..upto that headings may use, mapped to their numbers."""
    word = feminine_ordinal if kind == "article" else masculine_ordinal
    return {word(n): n for n in range(1, upto + 1)}


def _arr(words) -> Column:
    return F.array(*[F.lit(w) for w in words])


def _below_hundred_col(n: Column, ones, compound_ones, teens) -> Column:
    tens = (n / 10).cast("int")
    unit = n % 10
    return (
        F.when(n < 10, F.element_at(_arr(ones), n))
        .when(n < 20, F.element_at(_arr(teens), n - 9))
        .when(unit == 0, F.element_at(_arr(TENS), tens - 1))
        .otherwise(F.concat(F.element_at(_arr(compound_ones), unit), F.lit(" و"), F.element_at(_arr(TENS), tens - 1)))
    )


def feminine_ordinal_col(n: Column) -> Column:
    """Column version of :func:`feminine_ordinal`; NULL outside 1-999."""
    rest = n % 100
    hundreds = (n / 100).cast("int")
    small = _below_hundred_col(rest, FEMININE_ONES, FEMININE_COMPOUND_ONES, FEMININE_TEENS)
    return (
        F.when((n < 1) | (n > 999), F.lit(None).cast("string"))
        .when(n < 100, _below_hundred_col(n, FEMININE_ONES, FEMININE_COMPOUND_ONES, FEMININE_TEENS))
        .when(rest == 0, F.element_at(_arr(HUNDREDS), hundreds))
        .otherwise(F.concat(small, F.lit(" بعد "), F.element_at(_arr(HUNDREDS), hundreds)))
    )


def masculine_ordinal_col(n: Column) -> Column:
    """Column version of :func:`masculine_ordinal`; NULL outside 1-99."""
    return F.when((n >= 1) & (n <= 99), _below_hundred_col(n, MASCULINE_ONES, MASCULINE_COMPOUND_ONES, MASCULINE_TEENS))


def article_title(n: Column) -> Column:
    """Canonical article title, e.g. 'المادة الحادية عشرة'; outside 1-999 the number itself, as in 'المادة (1000)'."""
    return F.concat(F.lit(ARTICLE_WORD + " "), F.coalesce(feminine_ordinal_col(n.try_cast("int")), F.concat(F.lit("("), n.cast("string"), F.lit(")"))))


def chapter_title(n: Column) -> Column:
    """Canonical chapter title, e.g. 'الفصل الثاني'; outside 1-99 the number itself, as in 'الفصل (120)'."""
    return F.concat(F.lit(CHAPTER_WORD + " "), F.coalesce(masculine_ordinal_col(n.try_cast("int")), F.concat(F.lit("("), n.cast("string"), F.lit(")"))))


def canonical_titles(df, number_col: str, kind: str, out: str = "title_ar"):
    """Add the canonical title of each numbered row (kind 'article' or 'chapter')."""
    fn = article_title if kind == "article" else chapter_title
    return df.withColumn(out, fn(F.col(number_col)))
