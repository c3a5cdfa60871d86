"""Rating statistics grouped by feature value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, grouping, stddev_samp, when


def rating_summary(rating_col: str = "star_rating") -> list[Column]:
    """Return aggregates for the count, mean and sample standard deviation of non-null ratings."""
    return [
        count(rating_col).alias("n_rated"),
        avg(rating_col).alias("mean_rating"),
        stddev_samp(rating_col).alias("stddev_rating"),
    ]


def rating_profile(
    df: DataFrame, feature_col: str, rating_col: str = "star_rating"
) -> DataFrame:
    """Summarize ratings for each feature value, in ascending order with nulls first."""
    return df.groupBy(feature_col).agg(*rating_summary(rating_col)).orderBy(feature_col)


def aggregate_by_each(
    df: DataFrame,
    features: Sequence[str],
    aggregates: Sequence[Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by each feature separately in a single pass using grouping sets.

    Each output row holds the feature name in ``feature`` and its value, cast to string, in ``feature_value``.
    """
    grouping_sets = [[feature, *group_cols] for feature in features]
    feature_name = coalesce(
        *[when(grouping(feature) == 0, feature) for feature in features]
    )
    agg_df = df.groupingSets(grouping_sets, *features, *group_cols).agg(
        feature_name.alias("feature"), *aggregates
    )
    feature_value = coalesce(*[col(feature).cast("string") for feature in features])
    output_cols = [
        column for column in agg_df.columns if column not in {"feature", *features}
    ]
    return agg_df.select("feature", feature_value.alias("feature_value"), *output_cols)
