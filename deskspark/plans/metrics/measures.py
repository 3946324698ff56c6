"""The resolution time and satisfaction measures, and the segments they are reported by."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskspark.functions.rules import is_valid
from deskspark.functions.times import MICROS_PER_SECOND, micros_between
from deskspark.operators.percentiles import Measure
from deskspark.schema import SENTIMENTS

ALL = "all"
SEGMENT_COUNT = len(SENTIMENTS) + 1


def resolution_time(*percentiles: int, unit: int = MICROS_PER_SECOND) -> Measure:
    """Return the measure for time from creation to resolution, in seconds by default. Negative durations are kept."""
    return Measure(micros_between("created_at", "resolved_at"), percentiles, unit)


def satisfaction(*percentiles: int) -> Measure:
    """Return the measure for the satisfaction score. Out-of-range scores are kept."""
    return Measure(F.col("satisfaction_score"), percentiles)


def explode_with_total(field: str, label: str = ALL) -> Column:
    """Explode each row into one row for the total, named ``label``, and one for the value of ``field`` if valid."""
    return F.explode(
        F.when(is_valid(field), F.array(F.lit(label), field)).otherwise(
            F.array(F.lit(label))
        )
    )


def explode_sentiment_segments(df: DataFrame) -> DataFrame:
    """Add a ``segment`` column, emitting each row once for ``all`` and once for its sentiment if that is valid."""
    return df.withColumn("segment", explode_with_total("customer_sentiment"))
