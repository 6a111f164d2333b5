"""Selection of beats (feature rows) for analysis and training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.columns import evaluate_once
from pulseloom.functions.signal import all_finite
from pulseloom.operators.joins import join_lookup
from pulseloom.schemas import FEATURES


def feature_vector() -> Column:
    """Assemble the 54 feature columns into one array."""
    return F.expr(f"array({', '.join(FEATURES)})")


def expand_feature_vector(beats: DataFrame) -> DataFrame:
    """Replace the `vector` array with the 54 feature columns."""
    columns = (f"vector[{i}] AS {name}" for i, name in enumerate(FEATURES))
    return beats.selectExpr("*", *columns).drop("vector")


def complete(beats: DataFrame) -> DataFrame:
    """Keep beats whose features are all finite, replacing the feature columns with `vector`."""
    vectors = beats.withColumn("vector", evaluate_once(feature_vector())).drop(
        *FEATURES
    )
    return vectors.filter(all_finite(F.col("vector")))


def with_beat_class(
    beats: DataFrame, label_codes: DataFrame, spread_by: str, how: str = "left"
) -> DataFrame:
    """Add `beat_class` by exact match on `label`. An inner join drops rows without a class."""
    class_lookup = label_codes.select("label", "beat_class").dropna()
    return join_lookup(beats, class_lookup, ["label"], spread_by, how)
