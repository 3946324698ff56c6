"""Ordinal and one-hot encoding of categorical fields, with values indexed in order of first appearance."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.functions.literals import literal, literal_list
from deskspark.operators.ranking import with_rank
from deskspark.schema import require_columns

UNKNOWN = "unknown"
_MAX_INLINE_VALUES = 256
_MAX_ERROR_EXAMPLES = 10


def unpivot_fields(
    df: DataFrame, fields: Sequence[str], *passthrough_cols: Column | str
) -> DataFrame:
    """Unpivot ``fields`` into string columns ``field`` and ``value``, keeping ``passthrough_cols``."""
    stack_args = ", ".join(f"'{name}', CAST({name} AS string)" for name in fields)
    return df.select(
        *passthrough_cols,
        F.expr(f"stack({len(fields)}, {stack_args}) AS (field, value)"),
    )


@dataclass(frozen=True)
class _FieldEncoding:
    """A field's cardinality, its code for unknown values, and its values (``None`` if too many to inline)."""

    count: int = 0
    unknown: int = 0
    values: Sequence[str] | None = ()

    @property
    def width(self) -> int:
        return max(self.count, self.unknown + 1)


class CategoryIndex:
    """Categorical encoder backed by a lookup table of ``field``, ``value``, ``first_seen`` and ``code``.

    Low-cardinality fields are encoded with an inline expression. High-cardinality fields, which dirty data can
    produce, are encoded with a join, so the index never has to fit in memory.
    """

    def __init__(
        self,
        table: DataFrame,
        fields: Sequence[str],
        max_inline_values: int = _MAX_INLINE_VALUES,
    ):
        self.table, self.fields = table, tuple(fields)
        field_stats_df = table.groupBy("field").agg(
            F.count("*"),
            F.coalesce(
                F.max(F.when(F.col("value") == UNKNOWN, F.col("code"))), F.count("*")
            ),
            F.sort_array(
                F.collect_list(
                    F.when(F.col("code") < max_inline_values, F.struct("code", "value"))
                )
            ),
        )
        self._codes = dict.fromkeys(fields, _FieldEncoding())
        for name, cardinality, unknown_code, inline_entries in field_stats_df.collect():
            values = (
                [entry.value for entry in inline_entries]
                if cardinality <= max_inline_values
                else None
            )
            self._codes[name] = _FieldEncoding(cardinality, unknown_code, values)

    @classmethod
    def fit(cls, df: DataFrame, fields: Sequence[str], sort_key: Column) -> Self:
        """Index each field's distinct non-null values, including invalid ones, by their minimum ``sort_key``."""
        require_columns(df, fields)
        values_df = unpivot_fields(df, fields, sort_key.alias("position")).filter(
            F.col("value").isNotNull()
        )
        first_seen_df = values_df.groupBy("field", "value").agg(
            F.min("position").alias("first_seen")
        )
        ranked_df = with_rank(first_seen_df, ["first_seen"], "code", within="field")
        return cls(
            ranked_df.selectExpr("field", "value", "first_seen", "int(code) AS code"),
            fields,
        )

    def save(self, path: str) -> None:
        self.table.write.parquet(path, mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str, fields: Sequence[str]) -> Self:
        return cls(spark.read.parquet(path), fields)

    def class_count(self, name: str) -> int:
        """Return the number of distinct values seen in a field during fitting."""
        return self._codes[name].count

    @property
    def widths(self) -> dict[str, int]:
        """The one-hot vector size of each field, including the indicator for unknown values."""
        return {name: self._codes[name].width for name in self.fields}

    def with_codes(self, df: DataFrame, strict: bool = False) -> DataFrame:
        """Add a ``<field>_code`` column for each field.

        Null and unseen values map to the code for ``unknown``, which is the next unused code unless ``unknown``
        was seen during fitting. If ``strict`` is set, they raise ``ValueError`` instead.
        """
        require_columns(df, self.fields)
        code_exprs = {}
        for name in self.fields:
            values = self._codes[name].values
            if values is None:
                lookup_df = self.table.filter(F.col("field") == name).selectExpr(
                    "value AS _value", f"code AS {name}_code"
                )
                df = df.join(
                    lookup_df, F.col(name).cast("string") == F.col("_value"), "left"
                ).drop("_value")
                code_exprs[name] = f"{name}_code"
            else:
                values_sql = f"CAST(array({literal_list(values)}) AS array<string>)"
                code_exprs[name] = (
                    f"int(nullif(array_position({values_sql}, CAST({name} AS string)), 0) - 1)"
                )
        if strict:
            _raise_on_unseen_values(df, code_exprs)
        return df.withColumns(
            {
                f"{name}_code": F.expr(f"coalesce({sql}, {self._codes[name].unknown})")
                for name, sql in code_exprs.items()
            }
        )

    def with_hot_indices(
        self, df: DataFrame, start_offset: int = 0, strict: bool = False
    ) -> DataFrame:
        """Add ``hot_indices``, the active index of each field in the concatenated one-hot vector."""
        code_cols = [f"{name}_code" for name in self.fields]
        offsets = accumulate(self.widths.values(), initial=start_offset)
        indices_sql = ", ".join(
            f"{code_col} + {offset}" for code_col, offset in zip(code_cols, offsets)
        )
        return (
            self.with_codes(df, strict)
            .withColumn("hot_indices", F.expr(f"array({indices_sql})"))
            .drop(*code_cols)
        )

    def layout(self) -> DataFrame:
        """Return the lookup table with each field's ``class_count`` and each value's ``one_hot_offset``.

        Offsets assume strict encoding: fields in alphabetical order, with no extra indicator for unknown values.
        """
        counts = {name: self.class_count(name) for name in sorted(self.fields)}
        offsets = dict(zip(counts, accumulate(counts.values(), initial=0)))

        def build_lookup_sql(mapping: dict[str, int]) -> str:
            return f"map({', '.join(f'{literal(name)}, {value}' for name, value in mapping.items())})[field]"

        return self.table.selectExpr(
            "*",
            f"{build_lookup_sql(counts)} AS class_count",
            f"{build_lookup_sql(offsets)} + code AS one_hot_offset",
        )


def _raise_on_unseen_values(df: DataFrame, code_exprs: dict[str, str]) -> None:
    unseen_sql = ", ".join(
        f"if({sql} IS NULL, concat('{name}=', coalesce(CAST({name} AS string), 'null')), NULL)"
        for name, sql in code_exprs.items()
    )
    unseen_df = df.selectExpr(
        f"explode(array_compact(array({unseen_sql}))) AS problem"
    ).distinct()
    if examples := unseen_df.orderBy("problem").take(_MAX_ERROR_EXAMPLES):
        raise ValueError(
            f"Values without a code: {', '.join(row.problem for row in examples)}"
        )
