"""Assembly of TF-IDF, boolean, numeric and one-hot features into a single sparse vector."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.features.categories import CategoryIndex
from deskspark.features.tfidf import Vocabulary
from deskspark.functions import text
from deskspark.functions.numeric import MAX_INPUT_MAGNITUDE
from deskspark.functions.rules import null_if_invalid
from deskspark.operators.staging import spread
from deskspark.schema import ALL_FEATURES, FeatureSet, require_columns
from deskspark.session import run_concurrently
from deskspark.settings import TextSettings
from deskspark.sources.lake import read_document, write_document

TEXT_SOURCE = "text"


def tokenize_documents(
    df: DataFrame, *passthrough_cols: str, features: FeatureSet = ALL_FEATURES
) -> DataFrame:
    """Tokenize each row's concatenated text fields into ``words``, keeping ``passthrough_cols``."""
    text_df = spread(
        df.select(*passthrough_cols, text.concat_text_fields(features).alias("_text"))
    )
    return text_df.select(*passthrough_cols, text.tokenize("_text").alias("words"))


def with_feature_vectors(encoded_df: DataFrame, num_features: int) -> DataFrame:
    """Replace ``indices`` and ``weights`` with a dense ``features`` vector column for MLlib estimators."""
    gap_zeros = "array_repeat(0D, index - coalesce(get(indices, place - 1), -1) - 1)"
    clipped_weight = f"greatest(least(weights[place], {MAX_INPUT_MAGNITUDE}), -{MAX_INPUT_MAGNITUDE})"
    trailing_zeros = (
        f"array_repeat(0D, {num_features} - coalesce(array_max(indices), -1) - 1)"
    )
    dense_sql = f"concat(flatten(transform(indices, (index, place) -> array_append({gap_zeros}, {clipped_weight}))), {trailing_zeros})"
    return encoded_df.withColumn("features", array_to_vector(F.expr(dense_sql))).drop(
        "indices", "weights"
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Encoder that applies a fitted vocabulary and category index to a feature set."""

    features: FeatureSet
    vocabulary: Vocabulary
    categories: CategoryIndex

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        sort_key: Column,
        features: FeatureSet = ALL_FEATURES,
        settings: TextSettings = TextSettings(),
        valid_only: bool = False,
    ) -> Self:
        """Fit the vocabulary and category index, assigning category codes in ``sort_key`` order.

        With ``valid_only``, out-of-domain values are treated as unknown, so the schema bounds the vector size.
        """
        require_columns(train_df, features.columns)
        categorical_df = train_df.withColumns(
            {
                name: null_if_invalid(name)
                for name in features.categoricals
                if valid_only
            }
        )
        vocabulary, categories = run_concurrently(
            train_df.sparkSession,
            lambda: Vocabulary.fit(
                tokenize_documents(train_df, features=features), settings
            ),
            lambda: CategoryIndex.fit(categorical_df, features.categoricals, sort_key),
        )
        return cls(features, vocabulary, categories)

    @property
    def sources(self) -> dict[str, int]:
        """The number of features each source contributes, in vector order."""
        scalar_widths = dict.fromkeys(
            (*self.features.booleans, *self.features.numerics), 1
        )
        return {
            TEXT_SOURCE: len(self.vocabulary.terms),
            **scalar_widths,
            **self.categories.widths,
        }

    @property
    def width(self) -> int:
        return sum(self.sources.values())

    def transform(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Encode non-zero features as ascending ``indices`` and their ``weights``, keeping ``passthrough_cols``.

        Null and NaN are encoded as 0 and unseen categories as unknown, so no rows are dropped.
        """
        require_columns(df, self.features.columns)
        scalar_cols = (*self.features.booleans, *self.features.numerics)
        scalar_offset = len(self.vocabulary.terms)
        selected_cols = dict.fromkeys(
            (*passthrough_cols, *scalar_cols, *self.features.categoricals)
        )
        tfidf_df = self.vocabulary.with_weights(
            tokenize_documents(df, *selected_cols, features=self.features)
        )
        entries_sql = ", ".join(
            f"({index}, nanvl(CAST({name} AS double), 0D))"
            for index, name in enumerate(scalar_cols, scalar_offset)
        )
        nonzero_sql = f"filter(CAST(array({entries_sql}) AS array<struct<at: int, value: double>>), e -> e.value <> 0)"
        one_hot_weights = f"array_repeat(1D, {len(self.features.categoricals)})"
        return (
            self.categories.with_hot_indices(tfidf_df, scalar_offset + len(scalar_cols))
            .withColumn("_plain", F.expr(nonzero_sql))
            .selectExpr(
                *passthrough_cols,
                "concat(term_indices, _plain.at, hot_indices) AS indices",
                f"concat(term_weights, _plain.value, {one_hot_weights}) AS weights",
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        metadata = {
            "features": asdict(self.features),
            "text": asdict(self.vocabulary.settings),
        }
        run_concurrently(
            spark,
            lambda: write_document(spark, metadata, f"{path}/description.json"),
            lambda: self.vocabulary.save(spark, f"{path}/vocabulary.parquet"),
            lambda: self.categories.save(f"{path}/categories.parquet"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = read_document(spark, f"{path}/description.json")
        features = FeatureSet(
            **{group: tuple(names) for group, names in metadata["features"].items()}
        )
        return cls(
            features,
            Vocabulary.load(
                spark, f"{path}/vocabulary.parquet", TextSettings(**metadata["text"])
            ),
            CategoryIndex.load(
                spark, f"{path}/categories.parquet", features.categoricals
            ),
        )
