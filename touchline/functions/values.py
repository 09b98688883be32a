"""Column expressions for the values the project cleans, converts and prints.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.schema import DRAW_LABEL

# Wide exact type used while a value is cleaned, before it meets its column.
_WORK_DECIMAL = "decimal(38,10)"

# Text a stored INT column accepts: an optional sign and digits, end spaces allowed.
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# Text a stored DECIMAL column accepts: a plain decimal literal, end spaces allowed.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


# Kinds of a statistic value, as small integer codes.
NULL_KIND, TEXT_KIND, NUMBER_KIND, OTHER_KIND = 0, 1, 2, 3


def percent_number(text: Column) -> Column:
    """The number in a text such as ``57.5%``; NULL if what remains without '%' is none."""
    return F.trim(F.replace(text, F.lit("%"), F.lit(""))).try_cast(_WORK_DECIMAL)


def clean_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cleans VARIANT statistic values, one narrow projection per step.

    For each column ``c`` adds ``c__kind`` (kind code after cleaning),
    ``c__text`` (text of a text or other value) and ``c__number`` (exact
    value of a number). Text ending in '%' loses every '%' and becomes a
    number when what remains reads as a decimal (end spaces allowed), else
    its cleaned value is NULL; other values pass through. Each step refers
    to the previous step's columns by name, so expressions stay linear in
    size instead of nesting one step inside the next.

    Each value is rendered as JSON text once; its first character tells its
    kind, a number converts from that text, and a string is unquoted
    directly unless it holds an escape, which is rare.
    """
    step1 = df.select("*", *[F.to_json(F.col(c)).alias(f"{c}__json") for c in columns])
    step2 = step1.select("*", *[x for c in columns for x in (
        F.when(F.col(f"{c}__json").isNull() | (F.col(f"{c}__json") == "null"), F.lit(NULL_KIND))
        .when(F.col(f"{c}__json").startswith('"'), F.lit(TEXT_KIND))
        .when(F.col(f"{c}__json").rlike(r"^[-0-9]"), F.lit(NUMBER_KIND))
        .otherwise(F.lit(OTHER_KIND)).alias(f"{c}__raw_kind"),
    )])
    step3 = step2.select("*", *[x for c in columns for x in (
        F.when(F.col(f"{c}__raw_kind") == TEXT_KIND,
               F.when(F.col(f"{c}__json").contains("\\"), F.try_variant_get(F.col(c), "$", "string"))
               .otherwise(F.expr(f"substring(`{c}__json`, 2, length(`{c}__json`) - 2)")))
        .alias(f"{c}__raw_text"),
        F.when(F.col(f"{c}__raw_kind") == NUMBER_KIND, F.col(f"{c}__json").try_cast(_WORK_DECIMAL))
        .alias(f"{c}__raw_number"),
    )])
    step4 = step3.select("*", *[
        F.coalesce(F.col(f"{c}__raw_text").endswith("%"), F.lit(False)).alias(f"{c}__percent") for c in columns
    ])
    step5 = step4.select("*", *[
        F.when(F.col(f"{c}__percent"), percent_number(F.col(f"{c}__raw_text"))).alias(f"{c}__percent_number")
        for c in columns
    ])
    step6 = step5.select("*", *[x for c in columns for x in (
        F.when(F.col(f"{c}__percent"),
               F.when(F.col(f"{c}__percent_number").isNotNull(), F.lit(NUMBER_KIND)).otherwise(F.lit(NULL_KIND)))
        .otherwise(F.col(f"{c}__raw_kind")).alias(f"{c}__kind"),
        F.when(F.col(f"{c}__percent"), F.col(f"{c}__percent_number"))
        .otherwise(F.col(f"{c}__raw_number")).alias(f"{c}__number"),
        F.when(F.col(f"{c}__percent"), F.lit(None).cast("string"))
        .when(F.col(f"{c}__raw_kind") == TEXT_KIND, F.col(f"{c}__raw_text"))
        .when(F.col(f"{c}__raw_kind") == OTHER_KIND, F.col(f"{c}__json")).alias(f"{c}__text"),
    )])
    helpers = [f"{c}__{h}" for c in columns
               for h in ("json", "raw_kind", "raw_text", "raw_number", "percent", "percent_number")]
    return step6.drop(*helpers)


def convert_cleaned(kind: Column, text: Column, number: Column, dtype: T.DataType) -> Column:
    """Convert a cleaned value to its stored column type; NULL when it fails.

    Numbers convert, fractions rounding half to even into INT and half away
    from zero into DECIMAL; text converts only as a plain integer (INT) or
    decimal (DECIMAL) literal, end spaces allowed; out-of-range values fail.
    """
    if isinstance(dtype, T.IntegerType):
        from_number = F.bround(number, 0).try_cast(T.IntegerType())
        from_text = F.when(text.rlike(_INT_TEXT), F.trim(text).try_cast(T.IntegerType()))
    elif isinstance(dtype, T.DecimalType):
        from_number = number.try_cast(dtype)
        from_text = F.when(text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast(_WORK_DECIMAL).try_cast(dtype))
    else:
        raise TypeError(f"no conversion to {dtype}")
    return F.when(kind == NUMBER_KIND, from_number).when(kind == TEXT_KIND, from_text)


def plain_decimal_text(number: Column) -> Column:
    """A decimal printed plainly without trailing zeros: 58, 57.5, 0.25."""
    text = number.cast("string")
    trimmed = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")


def parse_kickoff(text: Column) -> Column:
    """ISO-8601 local date-time to a zoneless timestamp; the offset is dropped.

    ``2024-09-15T23:30:00-05:00`` gives ``2024-09-15 23:30:00``; text that
    does not parse, or holds no time of day, gives NULL.
    """
    return F.when(text.rlike(r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:"), text.try_cast(T.TimestampNTZType()))


def match_winner(home_team: Column, away_team: Column, home_goals: Column, away_goals: Column,
                 draw_label: str = DRAW_LABEL) -> Column:
    """Name of the side with more goals, otherwise the draw label.

    A NULL score on either side also falls through to the draw label, so the
    winner is NULL only when the winning side has no name.
    """
    return (
        F.when(home_goals > away_goals, home_team)
        .when(away_goals > home_goals, away_team)
        .otherwise(F.lit(draw_label))
    )


def text_or_unknown(value: Column) -> Column:
    """Value as text for labels, '?' when NULL."""
    return F.coalesce(value.cast("string"), F.lit("?"))
