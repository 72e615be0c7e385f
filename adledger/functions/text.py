"""Strict parsing of text fields into typed values, as Column expressions.

Raw inputs arrive as text. These helpers decide, per value and without any
Python per row, whether a text fits a stored type and what value it holds.
All patterns are anchored with ``\\A`` and ``\\z`` (Java's ``$`` would also match
before a final newline), and digits mean ASCII digits only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from adledger.functions.numeric import WHOLE
from adledger.schema import MONEY

# ASCII white space: space, tab, newline, carriage return, form feed, vertical tab.
ASCII_SPACE = r"[ \t\n\r\f\x0B]"

# Largest magnitude of a decimal(12,2) in cents.
MAX_MONEY_CENTS = 999_999_999_999

ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


ASCII_SPACE_CHARS = " \t\n\r\f\x0b"


def trim_ascii(text: Column) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.trim(text, F.lit(ASCII_SPACE_CHARS))


def empty_to_null(text: Column) -> Column:
    return F.when(text != F.lit(""), text)


def strict_date(text: Column) -> Column:
    """The date written exactly as ``yyyy-MM-dd`` naming a real day, else NULL."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def int_value(text: Column, allow_sign: bool, dtype: str = "int") -> Column:
    """The integer of type ``dtype`` written in ``text``, else NULL.

    Surrounding ASCII blanks and leading zeros are allowed; anything else outside an optional
    sign and ASCII digits is not. The pattern comes first because a cast alone takes more.
    """
    sign = "[+-]?" if allow_sign else ""
    return F.when(text.rlike(rf"\A{ASCII_SPACE}*{sign}[0-9]+{ASCII_SPACE}*\z"), text.try_cast(dtype))


def money_value(text: Column) -> Column:
    """The numeral in ``text``, which may have an exponent, rounded half away from zero to cents, else NULL.

    ``text`` must be free of surrounding blanks. A cast is exact, but writes out all the digits that an
    exponent stands for. An exponent far beyond the text's length is therefore judged by its sign.
    """
    power = F.regexp_extract(text, NUMERAL_WITH_EXPONENT, 4)
    reach = F.length(text) + 12
    near = power.try_cast("int").between(-reach, reach)
    tiny = power.startswith("-") | text.rlike(r"\A[+-]?[0.]+[eE]")
    scaled = F.when(near, text.try_cast(MONEY)).when(tiny, F.lit(0).cast(MONEY))
    return F.when(text.rlike(PLAIN_NUMERAL), text.try_cast(MONEY)).when(text.rlike(NUMERAL_WITH_EXPONENT), scaled)


@dataclass(frozen=True)
class Numeral:
    """A decimal numeral read exactly and rounded half away from zero to cents.

    ``matched`` tells whether the text has the numeral's shape; ``negative``
    whether it carries a minus sign; ``cents`` is the rounded magnitude in
    cents as ``decimal(38,0)``, NULL when it needs more than 38 digits.
    """

    matched: Column
    negative: Column
    cents: Column

    def in_money_range(self, allow_negative: bool) -> Column:
        small = self.cents.isNotNull() & (self.cents <= F.lit(MAX_MONEY_CENTS))
        if allow_negative:
            return self.matched & small
        return self.matched & small & (~self.negative | (self.cents == 0))

    def value(self) -> Column:
        """The rounded value as ``decimal(12,2)``; NULL when it does not fit."""
        signed = F.when(self.negative, -self.cents).otherwise(self.cents)
        value = (signed.cast(DecimalType(38, 2)) / F.lit(100)).cast(DecimalType(12, 2))
        return F.when(self.in_money_range(allow_negative=True), value)


# Numeral shapes: sign, whole digits, optional fraction, optional exponent.
NUMERAL_WITH_EXPONENT = r"\A([+-]?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
PLAIN_NUMERAL = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
NUMERAL_SIGNED = r"\A([+-]?)([0-9]+)(?:\.([0-9]+))?()\z"
NUMERAL_MONEY = r"\A()([0-9]+)(?:\.([0-9]{1,2}))?()\z"


def with_numeral(df: DataFrame, text: Column, name: str,
                 pattern: str = NUMERAL_WITH_EXPONENT) -> tuple[DataFrame, Numeral]:
    """Read ``text`` with one of the numeral patterns above, exactly.

    The digits are kept as text and shifted by the exponent; rounding to
    cents looks only at the first dropped digit, which is exact for half away
    from zero. Nothing is converted through a double. The parts are added as
    columns ``_{name}_*`` in stages, so each is computed once per row; the
    returned ``Numeral`` refers to them.
    """
    p = f"_{name}_"
    df = df.withColumn(p + "text", text)
    t = F.col(p + "text")
    df = df.select(
        "*",
        t.rlike(pattern).alias(p + "matched"),
        (F.regexp_extract(t, pattern, 1) == "-").alias(p + "negative"),
        F.regexp_extract(t, pattern, 2).alias(p + "whole"),
        F.regexp_extract(t, pattern, 3).alias(p + "frac"),
        F.regexp_extract(t, pattern, 4).alias(p + "exp"),
    )
    exp_text = F.col(p + "exp")
    df = df.select(
        "*",
        F.regexp_replace(F.concat(F.col(p + "whole"), F.col(p + "frac")), r"\A0+", "").alias(
            p + "digits"
        ),
        # Beyond these bounds any amount is zero or too large, and the sums below stay in range.
        F.when(exp_text == "", F.lit(0)).otherwise(
            F.when(exp_text.try_cast("int").isNotNull(),
                   F.greatest(F.lit(-10**9), F.least(F.lit(10**9), exp_text.try_cast("int"))))
        ).alias(p + "expv"),
        ((exp_text != "") & exp_text.try_cast("int").isNull() & exp_text.startswith("-")).alias(
            p + "tiny"
        ),
    )
    digits = F.col(p + "digits")
    # Number of digits to drop so that the last kept digit is hundredths.
    df = df.withColumn(p + "drop", -(F.col(p + "expv") - F.length(F.col(p + "frac"))) - F.lit(2))
    drop = F.col(p + "drop")
    n_digits = F.length(digits)
    kept = n_digits - drop
    head = F.when(kept > 0, F.substring(digits, F.lit(1), kept)).otherwise(F.lit(""))
    round_digit = F.when(
        (kept >= 0) & (drop > 0), F.substring(digits, F.greatest(kept, F.lit(0)) + 1, F.lit(1))
    )
    up = F.when(round_digit >= F.lit("5"), F.lit(1)).otherwise(F.lit(0))
    head_value = F.when(F.length(head) <= 38, F.when(head == "", F.lit("0")).otherwise(head))
    pad = -drop
    cents = (
        F.when(digits == "", F.lit(0).cast(WHOLE))
        .when(F.col(p + "tiny"), F.lit(0).cast(WHOLE))
        .when(F.col(p + "expv").isNull(), F.lit(None).cast(WHOLE))
        .when(
            drop <= 0,
            F.when(
                n_digits + pad <= 38,
                F.concat(digits, F.repeat(F.lit("0"), F.greatest(pad, F.lit(0)))).try_cast(WHOLE),
            ),
        )
        .when(kept < 0, F.lit(0).cast(WHOLE))
        .otherwise((head_value.try_cast(WHOLE) + up).cast(WHOLE))
    )
    df = df.withColumn(p + "cents", F.when(F.col(p + "matched"), cents))
    df = df.drop(p + "text", p + "whole", p + "frac", p + "exp", p + "digits", p + "expv",
                 p + "tiny", p + "drop")
    return df, Numeral(F.col(p + "matched"), F.col(p + "negative"), F.col(p + "cents"))


def drop_numeral(df: DataFrame, name: str) -> DataFrame:
    p = f"_{name}_"
    return df.drop(p + "matched", p + "negative", p + "cents")


def flag_value(text: Column) -> Column:
    """Boolean written as true/false, t/f, yes/no or 1/0 in any case, around blanks."""
    t = F.lower(trim_ascii(text))
    return (
        F.when(t.isin("true", "t", "yes", "1"), F.lit(True))
        .when(t.isin("false", "f", "no", "0"), F.lit(False))
    )
