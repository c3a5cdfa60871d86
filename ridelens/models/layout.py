"""Categorical encoding and feature vector layout."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, lit

from ridelens.operators.joins import join_dimension
from ridelens.operators.profiles import aggregate_by_each
from ridelens.operators.ranking import with_row_numbers
from ridelens.operators.small_tables import collect_at_most

# Limit cardinality because a model holds its categories in memory.
MAX_CATEGORIES = 100_000


@dataclass(frozen=True)
class Features:
    """A model's input columns. Categorical columns contain strings."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        """All column names, in feature vector order."""
        return self.numeric + self.categorical


class Slot(NamedTuple):
    """One position in a feature vector: a numeric feature or a category's one-hot indicator."""

    feature: str
    category: str | None = None

    @property
    def name(self) -> str:
        """The slot name, such as ``age`` or ``vehicle_color=red``."""
        return (
            self.feature if self.category is None else f"{self.feature}={self.category}"
        )


def category_counts(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Count rows as ``n_rides`` for each ``feature`` in ``columns`` and each non-null ``category``."""
    counts_df = aggregate_by_each(
        df, columns, [F.sum(weight_col or lit(1)).alias("n_rides")]
    )
    return counts_df.withColumnRenamed("feature_value", "category").dropna(
        subset="category"
    )


def category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each feature's categories from 0 by descending frequency, breaking ties in byte order.

    The last category is the reference category: it has no slot and is encoded as all zeros.
    """
    return with_row_numbers(
        category_counts(df, columns), ["feature"], [desc("n_rides"), "category"]
    ).select(
        "feature",
        "category",
        (col("place") - 1).cast("int").alias("category_index"),
        "n_rides",
        (col("place") < col("group_size")).alias("has_slot"),
    )


def with_codes(
    df: DataFrame, codes_df: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add a category code column for each feature, named by ``output_cols``. Unmatched values get null."""
    indexed_df = df
    for feature, output_col in output_cols.items():
        lookup_df = codes_df.filter(col("feature") == feature).select(
            "category", "category_index"
        )
        indexed_df = join_dimension(
            indexed_df,
            lookup_df.toDF(feature, output_col),
            feature,
            "left",
            skewed_like=df,
        )
    return indexed_df


@dataclass(frozen=True)
class FeatureLayout:
    """The layout of a feature vector: numeric features followed by one-hot encoded categorical features.

    ``categories`` lists each feature's values in code order. The last is the reference category and has no
    slot. Unseen values get the same all-zero encoding.
    """

    numeric: Sequence[str]
    categories: Mapping[str, Sequence[str]]

    @classmethod
    def from_counts(
        cls, numeric: Sequence[str], counts: Mapping[str, Mapping[str, int]]
    ) -> "FeatureLayout":
        """Build a layout with categories ordered by descending frequency, breaking ties in byte order."""
        ranked = {
            feature: sorted((-n, value) for value, n in freqs.items())
            for feature, freqs in counts.items()
        }
        return cls(
            list(numeric),
            {
                feature: [value for _, value in pairs]
                for feature, pairs in ranked.items()
            },
        )

    @classmethod
    def learn(
        cls, examples_df: DataFrame, features: Features, weight_col: str | None = None
    ) -> "FeatureLayout":
        """Fit a layout by counting the categories of all features in a single pass."""
        counts = {feature: {} for feature in features.categorical}
        if counts:
            counts_df = category_counts(examples_df, features.categorical, weight_col)
            for feature, category, n in collect_at_most(
                counts_df, MAX_CATEGORIES, "categories"
            ):
                counts[feature][category] = n
        return cls.from_counts(features.numeric, counts)

    @property
    def slots(self) -> list[Slot]:
        """The slots of the feature vector, in order."""
        indicators = [
            Slot(name, value)
            for name, values in self.categories.items()
            for value in values[:-1]
        ]
        return [*map(Slot, self.numeric), *indicators]

    def encode(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add the feature vector column. Numeric features must not be null."""
        label_exprs = {}
        stages = []
        one_hot_cols = []
        temp_cols = []
        for feature, values in self.categories.items():
            if len(values) < 2:
                continue
            label_col, index_col, one_hot_col = (
                f"_{feature}_{suffix}" for suffix in ("label", "index", "block")
            )
            # MLlib rejects empty category names, so index values by slot name. Values without a slot
            # share one extra index at the end, which the encoder maps to all zeros.
            label_exprs[label_col] = concat(lit(Slot(feature, "").name), feature)
            slot_names = [Slot(feature, value).name for value in values[:-1]]
            stages.append(
                StringIndexerModel.from_labels(
                    slot_names, label_col, index_col, handleInvalid="keep"
                )
            )
            stages.append(
                OneHotEncoder(inputCol=index_col, outputCol=one_hot_col, dropLast=True)
            )
            one_hot_cols.append(one_hot_col)
            temp_cols += [label_col, index_col, one_hot_col]
        stages.append(
            VectorAssembler(
                inputCols=[*self.numeric, *one_hot_cols], outputCol=output_col
            )
        )
        prepared_df = df.withColumns(label_exprs)
        # All vector sizes are known from the indexer labels, so this fit does not scan the data.
        return (
            Pipeline(stages=stages)
            .fit(prepared_df)
            .transform(prepared_df)
            .drop(*temp_cols)
        )
