"""Feature stages: category index, one-hot block, assembled vector, scaling.

The stages are stock ``pyspark.ml`` transformers.  The index numbers
categories by falling frequency (ties by name); values not seen when fitting
get index k, which the one-hot encoder drops, so the block has width k and an
unseen value is all zeros.  Scaling divides every slot by its training sample
standard deviation without centring; a constant slot becomes 0.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.schema import FEATURE_MEASURES


def category_indexer(category: str = "Weather_Grouped", out: str = "Weather_Index") -> StringIndexer:
    """Index by falling frequency, ties by name; unseen and null values get the last index."""
    return StringIndexer(inputCol=category, outputCol=out, handleInvalid="keep",
                         stringOrderType="frequencyDesc")


def category_encoder(index: str = "Weather_Index", out: str = "Weather") -> OneHotEncoder:
    """Indicator block of width k; the unseen index becomes all zeros."""
    return OneHotEncoder(inputCol=index, outputCol=out, dropLast=True)


def assembler(measures=FEATURE_MEASURES, block: str = "Weather", duration: str = "Duration_Minutes",
              out: str = "features") -> VectorAssembler:
    """Slots: the measures in order, the category block, then the duration."""
    return VectorAssembler(inputCols=list(measures) + [block, duration], outputCol=out, handleInvalid="error")


def scaler(features: str = "features", out: str = "scaled_features") -> StandardScaler:
    """Divide each slot by its sample standard deviation, without centring."""
    return StandardScaler(inputCol=features, outputCol=out, withMean=False, withStd=True)


def feature_stages(category: str = "Weather_Grouped", measures=FEATURE_MEASURES,
                   duration: str = "Duration_Minutes") -> list:
    """Index, encode, assemble and scale, in that order."""
    return [category_indexer(category), category_encoder(), assembler(measures, duration=duration), scaler()]


def fit_feature_stages(train: DataFrame, **kwargs) -> PipelineModel:
    """Fit the feature stages on training rows only."""
    return Pipeline(stages=feature_stages(**kwargs)).fit(train)


def as_array(vector_col: str, out: str | None = None):
    """A vector column flattened to ``array<double>``."""
    return vector_to_array(F.col(vector_col)).alias(out or vector_col)


def category_index_table(df: DataFrame, category: str = "Weather_Grouped") -> DataFrame:
    """Per category present: its row count and the index the fitted indexer gives it."""
    model = category_indexer(category, "__index").fit(df)
    counts = df.groupBy(category).agg(F.count(F.lit(1)).alias("rows"))
    return model.transform(counts).select(category, "rows", F.col("__index").alias("weather_index"))
