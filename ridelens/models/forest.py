"""A fitted MLlib random forest, bundled with its bins and category codes."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ridelens.functions.rides import HIGH, LOW
from ridelens.models.binning import Bins, bin_columns, with_bins
from ridelens.models.layout import FeatureLayout
from ridelens.sources import files


def encode_binned(binned_df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Add a ``features`` vector column that uses bin indices in place of the numeric features."""
    encoded_df = FeatureLayout(bin_columns(layout.numeric), layout.categories).encode(
        binned_df
    )
    # MLlib marks bin indices as nominal. Reset the metadata so trees treat them as continuous and split on thresholds.
    return encoded_df.withMetadata(
        "features", {"ml_attr": {"num_attrs": len(layout.slots)}}
    )


@dataclass(frozen=True)
class Forest:
    """Binary classifier for labels 0 and 1. If the training set was empty, it has no trees and predicts null."""

    layout: FeatureLayout
    bins: Bins
    trees: RandomForestClassificationModel | None
    # Reference date for time-dependent features such as age. Scoring must use the same date as training.
    as_of: date | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a saved forest."""
        metadata = files.read_json(spark, f"{path}/model.json")
        trees = (
            RandomForestClassificationModel.load(f"{path}/trees")
            if metadata["has_trees"]
            else None
        )
        as_of = date.fromisoformat(metadata["as_of"]) if metadata.get("as_of") else None
        return cls(FeatureLayout(**metadata["layout"]), metadata["bins"], trees, as_of)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest with its bins, category codes and reference date to a new directory."""
        if self.trees:
            self.trees.save(f"{path}/trees")
        metadata = {
            "layout": asdict(self.layout),
            "bins": self.bins,
            "has_trees": bool(self.trees),
        }
        files.write_json(
            spark,
            f"{path}/model.json",
            {**metadata, "as_of": self.as_of and self.as_of.isoformat()},
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the low and high class probabilities as ``probability`` and the more likely class as ``prediction``.

        Rows must have all features. Scoring needs no shuffle, so it also works on streaming DataFrames.
        """
        return self.score_binned(with_bins(df, self.bins)).drop(*bin_columns(self.bins))

    def score_binned(self, binned_df: DataFrame) -> DataFrame:
        """Score rows whose numeric features are already binned."""
        if self.trees:
            output_df = self.trees.transform(encode_binned(binned_df, self.layout))
            scored_df = output_df.select(
                *binned_df.columns,
                vector_to_array(col("probability")).alias("probability"),
            )
        else:
            scored_df = binned_df.withColumn(
                "probability", lit(None).cast("array<double>")
            )
        probabilities = col("probability")
        return scored_df.withColumn(
            "prediction", (probabilities[HIGH] > probabilities[LOW]).cast("int")
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's impurity-based importance, summed over its vector slots."""
        totals = dict.fromkeys([*self.layout.numeric, *self.layout.categories], 0.0)
        if self.trees:
            for slot, importance in zip(
                self.layout.slots, self.trees.featureImportances.toArray().tolist()
            ):
                totals[slot.feature] += importance
        return totals
