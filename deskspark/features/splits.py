"""Chronological train/validation/test split."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskspark.operators.ranking import with_rank
from deskspark.operators.timeline import Timeline
from deskspark.schema import position_columns
from deskspark.settings import SplitSettings

_NULLS_LAST_SENTINEL = 10**18


def with_row_no(df: DataFrame) -> DataFrame:
    """Add ``row_no`` if it is missing, ordering by the position columns or falling back to ``ticket_id``."""
    if "row_no" in df.columns:
        return df
    return with_rank(df, position_columns(df) or ["ticket_id"], "row_no").drop(
        "group_size"
    )


class ChronologicalSplit:
    """Training, validation and test splits of rows ordered by time (nulls last), then by ``tiebreaker``.

    Each split is a predicate on the timestamp and tiebreaker, so selecting one requires no shuffle. With
    ``never_empty``, every split gets at least one row, so the input must have at least three rows.
    """

    def __init__(
        self,
        df: DataFrame,
        settings: SplitSettings = SplitSettings(),
        never_empty: bool = False,
        tiebreaker: str = "row_no",
    ):
        self.rows = df
        self._time = settings.time_column
        self._tie = tiebreaker
        self._timeline = Timeline(df, self._time, [tiebreaker])
        self.size = self._timeline.size
        self.train_end = int(self.size * settings.train)
        self.validation_end = int(self.size * (settings.train + settings.validation))
        if never_empty:
            self.require_three_rows()
            self.train_end = min(max(self.train_end, 1), self.size - 2)
            self.validation_end = min(
                max(self.validation_end, self.train_end + 1), self.size - 1
            )

    def require_three_rows(self) -> None:
        if self.size < 3:
            raise ValueError(
                f"A three-way split needs at least three rows, not {self.size}"
            )

    @cached_property
    def is_training(self) -> Column:
        return self._timeline.first(self.train_end)

    @cached_property
    def is_test(self) -> Column:
        return ~self._timeline.first(self.validation_end)

    @property
    def is_validation(self) -> Column:
        return ~self.is_training & ~self.is_test

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(self.is_training)

    @property
    def order(self) -> list[Column]:
        return [F.asc_nulls_last(self._time), F.asc(self._tie)]

    @property
    def position(self) -> Column:
        """The sort key packed into one decimal. Unlike a struct, this lets ``min`` use hash aggregation."""
        micros_sql = f"CAST(coalesce(unix_micros({self._time}), {_NULLS_LAST_SENTINEL}) AS decimal(19, 0))"
        return F.expr(f"{micros_sql} * {2**64}BD + row_no")

    def ranked(self, *columns: str) -> DataFrame:
        """Return ``columns`` with each row's zero-based ``time_rank`` and ``split`` name."""
        required_cols = dict.fromkeys([*columns, self._time, self._tie])
        rank = F.col("time_rank")
        split_name = (
            F.when(rank < self.train_end, "train")
            .when(rank < self.validation_end, "validation")
            .otherwise("test")
        )
        ranked_df = with_rank(self.rows.select(*required_cols), self.order, "time_rank")
        return ranked_df.select(*columns, rank, split_name.alias("split"))
