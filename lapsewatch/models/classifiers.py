"""Fit a forest or logistic classifier on imbalanced data, and save it with its encoder.

Classifiers train on ``examples``: rows with a unique ``example_id``, ``features`` and ``label``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from lapsewatch.models.encoding import InputEncoder
from lapsewatch.models.forest import Forest, ForestSettings
from lapsewatch.models.logistic import Logistic, LogisticSettings
from lapsewatch.models.shallow_forest import ShallowForest, is_shallow
from lapsewatch.operators.oversampling import oversample
from lapsewatch.operators.sampling import with_class_weights
from lapsewatch.sources import files

Classifier = Forest | ShallowForest | Logistic
ClassifierSettings = ForestSettings | LogisticSettings

FOREST, LOGISTIC = "forest", "logistic"
CLASSIFIER_KINDS = (FOREST, LOGISTIC)

_CLASSIFIERS_BY_NAME = {cls.__name__: cls for cls in (Forest, ShallowForest, Logistic)}


def example_columns(
    key: str = "customer_id", label: str = "is_churned"
) -> list[Column]:
    """Return the ``example_id`` and ``label`` column expressions for labelled rows."""
    return [xxhash64(key).alias("example_id"), col(label).alias("label")]


def fit_balanced(examples: DataFrame, settings: ClassifierSettings) -> Classifier:
    """Fit a forest after oversampling, or a logistic model with class weights."""
    if isinstance(settings, LogisticSettings):
        return Logistic.fit(with_class_weights(examples, "label"), settings)
    balanced_df = oversample(
        examples, reach=settings.neighbour_reach, seed=settings.seed
    )
    return (ShallowForest if is_shallow(settings) else Forest).fit(
        balanced_df, settings
    )


@dataclass(frozen=True)
class ChurnModel:
    """A classifier together with the encoder that produced its features."""

    encoder: InputEncoder
    classifier: Classifier

    def score(self, df: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Return ``keep_cols``, which must uniquely identify a row, and ``churn_probability``."""
        return self.classifier.score(self.encoder.encode(df, *keep_cols))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write a new release to ``folder``, then mark it as current.

        Earlier releases are retained, so a failed save is safe and running streams keep their model.
        """
        release = f"release-{uuid.uuid4().hex}"
        self.encoder.save(spark, f"{folder}/{release}")
        self.classifier.save(spark, f"{folder}/{release}")
        manifest = {"release": release, "classifier": type(self.classifier).__name__}
        files.write_json(spark, f"{folder}/current.json", manifest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ChurnModel:
        """Load the current release. Raises `MissingArtifact` if any part of it is missing."""
        manifest = files.read_json(spark, f"{folder}/current.json")
        release_path = f"{folder}/{manifest['release']}"
        classifier = _CLASSIFIERS_BY_NAME[manifest["classifier"]].load(
            spark, release_path
        )
        return cls(InputEncoder.load(spark, release_path), classifier)
