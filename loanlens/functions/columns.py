"""Scalar column expressions of the lending analyses.

All are built from Spark's native functions so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.schemas import MONEY

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: ColumnLike) -> Column:
    """The text without surrounding white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def status_is(c: ColumnLike, value: str, exact: bool = False) -> Column:
    """Status comparison.

    ``exact`` compares the stored text as is.  Otherwise surrounding white
    space and case are ignored, so ``'APPROVED'`` and ``' approved '`` both
    match ``'Approved'``.
    """
    if exact:
        return _col(c) == F.lit(value)
    return F.lower(trimmed(c)) == F.lit(value.lower())


def canonical_status(c: ColumnLike, canonical: list[str]) -> Column:
    """The canonical value a status spelling stands for, or NULL."""
    key = F.lower(trimmed(c))
    out = F.lit(None).cast("string")
    for value in reversed(canonical):
        out = F.when(key == F.lit(value.lower()), F.lit(value)).otherwise(out)
    return out


def delinquency_bucket(days: ColumnLike) -> Column:
    """Lateness bucket of a repayment.

    0 is ``Current``; inclusive ranges ``1-29 Days``, ``30-59 Days`` and
    ``60-89 Days``; 90 and above ``90+ Days``; NULL or negative ``Current``.
    """
    d = _col(days)
    return (F.when(d == 0, "Current")
            .when(d.between(1, 29), "1-29 Days")
            .when(d.between(30, 59), "30-59 Days")
            .when(d.between(60, 89), "60-89 Days")
            .when(d >= 90, "90+ Days")
            .otherwise("Current"))


def customer_rating(avg_days: ColumnLike) -> Column:
    """Rating from mean days past due; first match wins, NULL is ``Poor``."""
    a = _col(avg_days)
    return (F.when(a == 0, "Excellent")
            .when(a <= 30, "Good")
            .when(a <= 90, "Fair")
            .otherwise("Poor"))


def full_name(first: ColumnLike, last: ColumnLike) -> Column:
    """``first last`` joined by one space; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def percentage(num: ColumnLike, den: ColumnLike, scale: int = 2) -> Column:
    """``round(num / den * 100, scale)`` in double, dividing first.

    NULL when the divisor is zero or NULL.  Rounding is half up.
    """
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.round(F.try_divide(n, F.when(d != 0, d)) * 100, scale)


def exact_percentage(num: ColumnLike, den: ColumnLike, scale: int = 2) -> Column:
    """``round(num / den * 100, scale)`` in exact decimal arithmetic, as double.

    NULL when the divisor is zero or NULL.  Rounding is half up.
    """
    n, d = _col(num), _col(den)
    ratio = F.try_divide(n, F.when(d != 0, d))
    return F.round(ratio * F.lit(100), scale).cast("double")


def format_currency(amount: ColumnLike) -> Column:
    """``$`` with comma thousands separators and two decimals; NULL stays NULL."""
    a = _col(amount)
    return F.when(a.isNotNull(), F.concat(F.lit("$"), F.format_number(a.cast(MONEY), 2)))


def loan_description(sub_product: ColumnLike, product: ColumnLike, amount: ColumnLike) -> Column:
    """The standard one-sentence description of an application."""
    return F.concat(F.lit("Application for "), _col(sub_product), F.lit(" "), _col(product),
                    F.lit(" of "), format_currency(amount), F.lit("."))


def wrap_words(text: ColumnLike, width: int = 80) -> Column:
    """Greedy word wrap into an array of lines of at most ``width`` characters.

    Splits on runs of white space, joins words by one space, never splits a
    word (a longer word takes a line alone) and emits no empty line.  A NULL
    text gives NULL; a blank one an empty array.

    After collapsing white space to single spaces, each line is the longest
    run that starts at a word and ends before a space or the end of the text,
    which is exactly the greedy fill; a word longer than the width matches
    the first alternative on its own.  One regular-expression pass per row.
    Other Unicode line separators are characters like any other.
    """
    t = _col(text)
    normalized = F.regexp_replace(F.regexp_replace(t, r"\s+", " "), r"^ | \z", "")
    pattern = r"(?s)(\S{%d,}|\S.{0,%d}(?= |\z))" % (width + 1, width - 1)
    return F.when(t.isNotNull(), F.regexp_extract_all(normalized, F.lit(pattern), 1))


def installment_amount(amount: ColumnLike, parts: int = 12) -> Column:
    """``amount / parts`` rounded half up to cents, as money."""
    return F.round(_col(amount).cast(MONEY) / F.lit(parts), 2).cast(MONEY)


def half_amount(amount: ColumnLike) -> Column:
    """Half of an amount rounded half up to cents."""
    return F.round(_col(amount) * F.lit(0.5), 2).cast(MONEY)


def null_if_marker(c: ColumnLike) -> Column:
    """NULL for an empty field or the ``\\N`` marker, else the text unchanged."""
    v = _col(c)
    return F.when((v == "") | (v == F.lit("\\N")), F.lit(None).cast("string")).otherwise(v)


# ``\z`` is the absolute end: ``$`` would also accept a trailing line break.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]{0,2})?\z"
PLAIN_INTEGER = r"^-?[0-9]+\z"


def plain_decimal(c: ColumnLike, dtype: str = "decimal(10,2)") -> Column:
    """A plain decimal literal (optional minus, digits, up to two decimals) or NULL."""
    v = _col(c)
    return F.when(v.rlike(PLAIN_DECIMAL), v.try_cast(dtype))


def plain_integer(c: ColumnLike, dtype: str = "int") -> Column:
    """A plain integer literal (optional minus, digits) or NULL."""
    v = _col(c)
    return F.when(v.rlike(PLAIN_INTEGER), v.try_cast(dtype))


def strict_date(c: ColumnLike) -> Column:
    """A ``yyyy-MM-dd`` date; any other text or NULL gives NULL."""
    v = _col(c)
    return F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(v, "yyyy-MM-dd"))
