"""Text forms of numbers, durations and whole cases."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskspark.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    format_utc_timestamp,
)
from deskspark.schema import FIELDS, Field

# Seconds in the units of an ISO-8601 duration, in the order they are written. A year is 365 days.
_YEAR = 365 * SECONDS_PER_DAY
_DAY = SECONDS_PER_DAY
_HOUR = 3600
_MINUTE = 60
_DURATION_PATTERN = (
    r"^-?P(?:(\d+)Y)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:([\d.]+)S)?)?$"
)


def format_decimal(number: Column) -> Column:
    """The number to six decimals, without exponent or trailing zeros: ``100``, ``0.5``, ``0``."""
    return F.regexp_replace(number.cast("decimal(38,6)").cast("string"), r"\.?0+$", "")


def duration_text(micros: Column) -> Column:
    """Microseconds (halves go to the even one) as an ISO-8601 duration: ``P1DT2H3.25S``, ``-PT5S``."""
    signed = F.rint(micros).cast("bigint")
    length = F.abs(signed)

    def within(seconds: int) -> Column:
        return length % (seconds * MICROS_PER_SECOND)

    def unit(amount: Column, seconds: int, letter: str) -> Column:
        whole = F.call_function("div", amount, F.lit(seconds * MICROS_PER_SECOND))
        return F.when(whole > 0, F.concat(whole.cast("string"), F.lit(letter)))

    parts = [
        F.when(signed < 0, "-"),
        F.lit("P"),
        unit(length, _YEAR, "Y"),
        unit(within(_YEAR), _DAY, "D"),
        F.when(within(_DAY) > 0, "T"),
        unit(within(_DAY), _HOUR, "H"),
        unit(within(_HOUR), _MINUTE, "M"),
        F.when(
            within(_MINUTE) > 0,
            F.concat(format_decimal(within(_MINUTE) / MICROS_PER_SECOND), F.lit("S")),
        ),
    ]
    return F.when(length == 0, "PT0S").when(length > 0, F.concat_ws("", *parts))


def parse_duration_seconds(text: Column) -> Column:
    """The seconds in a duration written by :func:`duration_text`; null for any other text."""
    amounts = [
        F.coalesce(
            F.regexp_extract(text, _DURATION_PATTERN, group).try_cast("decimal(18,6)"),
            F.lit(0),
        )
        * seconds
        for group, seconds in enumerate((_YEAR, _DAY, _HOUR, _MINUTE, 1), start=1)
    ]
    length = sum(amounts[1:], amounts[0]).cast("double")
    return F.when(
        text.rlike(_DURATION_PATTERN),
        F.when(text.startswith("-"), -length).otherwise(length),
    )


def ticket_to_json() -> Column:
    """The row's 60 ticket fields as a JSON object, with null and non-finite values as explicit nulls."""
    return F.to_json(
        F.struct(*map(_to_json_value, FIELDS.values())), {"ignoreNullFields": "false"}
    )


def _to_json_value(field: Field) -> Column | str:
    if field.type == "timestamp":
        return format_utc_timestamp(field.name).alias(field.name)
    if field.type == "double":
        return F.when(F.abs(field.name) < float("inf"), F.col(field.name)).alias(
            field.name
        )
    return field.name
