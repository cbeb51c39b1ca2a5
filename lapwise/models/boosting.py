"""The lap-time model: squared-error gradient-boosted trees, trained with MLlib."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import asdict, dataclass
from typing import TypeVar

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from lapwise.distributed.workspace import get_shared_dir
from lapwise.keys import ENTRANT_KEY
from lapwise.operators.standings import PREDICTION_COL
from lapwise.sources.schemas import SchemaError
from lapwise.sources.versions import VersionStore

# One model covers circuits whose lap times differ by a minute. MLlib's default maxBins of 32
# would put all entrants of a race into one bin.
SPLIT_POINTS = 255
MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 250_000
MAX_PARTLY_FILLED_TASKS = 8
CONCURRENT_FITS = 9
MIN_CONCURRENT_FITS = 2
CACHED_ROWS_PER_CORE = 500_000

_MAX_FEATURE_VALUE = 1e30

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. ``sample_share`` is the subsampling rate for rows and features."""

    trees: int
    learning_rate: float
    max_depth: int
    sample_share: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class LapTimeModel:
    """A fitted model and its feature list. Predicts null if the training set was empty."""

    features: tuple[str, ...]
    boosting: Boosting
    n_train: int
    mean_label: float | None
    ensemble: GBTRegressionModel | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_lap_time_s``. Raise ``SchemaError`` if a feature column is missing."""
        missing = [name for name in self.features if name not in df.columns]
        if missing:
            raise SchemaError(f"The model needs the missing features {missing}")
        if self.ensemble is None:
            return df.withColumn(PREDICTION_COL, F.lit(None).cast("double"))
        scored = self.ensemble.transform(assemble_features(df, self.features)).drop(
            "features"
        )
        return scored.withColumn(
            PREDICTION_COL, _initial_prediction(self.mean_label) + F.col(PREDICTION_COL)
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return ranked feature importances (share of error reduction); all 0 if no tree splits."""
        scores = [0.0] * len(self.features)
        if self.ensemble is not None:
            scores = self.ensemble.featureImportances.toArray().tolist()
        ranking = sorted(range(len(scores)), key=lambda index: -scores[index])
        rows = [
            F.struct(
                F.lit(self.features[index]).alias("feature"),
                F.lit(index + 1).alias("feature_no"),
                F.lit(scores[index]).alias("importance"),
                F.lit(rank).alias("importance_rank"),
            )
            for rank, index in enumerate(ranking, 1)
        ]
        return spark.tvf.inline(F.array(*rows))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model, its features and its hyperparameters as a new version at ``path``."""
        store = VersionStore(spark, path)
        name = None
        if self.ensemble is not None:
            name = store.new_name()
            self.ensemble.save(store.folder(name))
        store.publish(
            {
                "features": self.features,
                "boosting": asdict(self.boosting),
                "n_train": self.n_train,
                "mean_label": self.mean_label,
                "ensemble": name,
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LapTimeModel":
        store = VersionStore(spark, path)
        metadata = store.current()
        name = metadata["ensemble"]
        return cls(
            features=tuple(metadata["features"]),
            boosting=Boosting(**metadata["boosting"]),
            n_train=metadata["n_train"],
            mean_label=metadata["mean_label"],
            ensemble=GBTRegressionModel.load(store.folder(name)) if name else None,
        )


def clip_to_finite(name: str) -> Column:
    """Clip a column to a finite range, preserving order, because estimators reject infinities."""
    value = F.col(name)
    return (
        F.when(value > _MAX_FEATURE_VALUE, _MAX_FEATURE_VALUE)
        .when(value < -_MAX_FEATURE_VALUE, -_MAX_FEATURE_VALUE)
        .otherwise(value)
    )


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble imputed feature columns into the vector column ``features``."""
    inputs = {f"_input_{name}": clip_to_finite(name) for name in features}
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    return assembler.transform(df.withColumns(inputs)).drop(*inputs)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled examples prepared for MLlib and reusable across model fits."""

    features: tuple[str, ...]
    label: str
    n_train: int
    mean_label: float | None
    laid_out: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], label: str = "label_s"
    ) -> "TrainingSet":
        """Build a training set from the labelled entrants in ``df``. Features must be imputed."""
        labelled = df.dropna(subset=label)
        n_train, mean_label = labelled.agg(F.count("*"), F.avg(label)).first()
        train_df = None
        if n_train:
            centred = labelled.withColumn(
                label, F.col(label) - _initial_prediction(mean_label)
            )
            train_df = _build_training_set(centred, features, label, n_train)
        return cls(tuple(features), label, n_train, mean_label, train_df)

    def fit(self, boosting: Boosting) -> LapTimeModel:
        ensemble = None
        if self.n_train:
            estimator = GBTRegressor(
                labelCol=self.label,
                predictionCol=PREDICTION_COL,
                maxIter=boosting.trees,
                # MLlib fits each tree to twice the residual, so its step is half the learning rate.
                stepSize=boosting.learning_rate / 2,
                maxDepth=boosting.max_depth,
                subsamplingRate=boosting.sample_share,
                featureSubsetStrategy=str(float(boosting.sample_share)),
                maxBins=SPLIT_POINTS,
                seed=boosting.seed,
            )
            ensemble = estimator.fit(self.laid_out)
        return LapTimeModel(
            self.features, boosting, self.n_train, self.mean_label, ensemble
        )


def fit_boosted_trees(
    df: DataFrame, features: Sequence[str], boosting: Boosting, label: str = "label_s"
) -> LapTimeModel:
    """Fit one model to all labelled entrants in ``df``. Features must be imputed."""
    return TrainingSet.of(df, features, label).fit(boosting)


def _initial_prediction(mean_label: float) -> float:
    """Return the base prediction for boosting, which MLlib would otherwise start from 0.

    Rounding removes floating-point differences caused by summation order.
    """
    return round(mean_label, 6)


def _build_training_set(
    df: DataFrame, features: Sequence[str], label: str, n_rows: int
) -> DataFrame:
    """Repartition evenly and deterministically, then assemble features and checkpoint.

    MLlib samples by partition and row position, so a fit is reproducible only if both depend on
    the data alone and not on the cluster. On every pass, each task builds and shuffles a full set
    of histograms regardless of its row count, so a few partitions are filled before more are
    added. The checkpoint truncates lineage, so any of the hundreds of passes can recover from a
    lost executor with one short read.
    """
    get_shared_dir(df.sparkSession)
    min_partitions = min(
        math.isqrt(n_rows // MIN_ROWS_PER_TASK), MAX_PARTLY_FILLED_TASKS
    )
    n_partitions = max(math.ceil(n_rows / MAX_ROWS_PER_TASK), min_partitions)
    sorted_df = df.repartition(n_partitions, *ENTRANT_KEY).sortWithinPartitions(
        *ENTRANT_KEY
    )
    return assemble_features(sorted_df, features).select("features", label).checkpoint()


def fit_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    n_rows: int,
) -> list[Result]:
    """Run independent fits of up to ``n_rows`` rows each concurrently, submitting them in order.

    A single fit leaves the cluster idle between its many passes. However, each fit caches its
    training data and several iterations of residuals, so concurrency is reduced for large fits
    to avoid cache eviction.
    """
    max_cached_fits = (
        spark.sparkContext.defaultParallelism * CACHED_ROWS_PER_CORE // max(n_rows, 1)
    )
    with ThreadPoolExecutor(
        min(max(max_cached_fits, MIN_CONCURRENT_FITS), CONCURRENT_FITS)
    ) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
