"""Column expressions for concatenating and tokenizing ticket text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskspark.schema import FeatureSet

# A token is a maximal run of two or more Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def concat_text_fields(features: FeatureSet) -> Column:
    """Concatenate the text fields, then the space-joined text lists, with no separator. Nulls are skipped."""
    return F.concat_ws(
        "", *features.texts, *(F.array_join(name, " ") for name in features.text_lists)
    )
