"""Full rebuild pipeline, from raw laps and corrections to a published release."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.distributed.workspace import resolve_output_dir
from lapwise.keys import ENTRANT_KEY
from lapwise.models.boosting import LapTimeModel
from lapwise.models.prediction import LABEL, FitResult, split_examples, train
from lapwise.models.presets import MONACO
from lapwise.operators.corrections import get_corrected_laps
from lapwise.operators.features import build_validated_race_features
from lapwise.operators.standings import POSITION_COL, PREDICTION_COL
from lapwise.plans.features import store_factors
from lapwise.plans.loading import load_corrections
from lapwise.plans.predictions import publish
from lapwise.sources.inputs import RaceData
from lapwise.sources.schemas import SCHEMAS
from lapwise.sources.tables import StoredTable
from lapwise.sources.versions import VersionStore

INPUT_TABLES = [table for table in SCHEMAS if table != "event_requests"]


def rebuild_from_corrected_laps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correct the laps, recompute all factors, train the Monaco model and publish a release.

    Stage outputs are stored under ``rebuilds/<id>``, where the ID is a fingerprint of the input
    files. A rerun on the same inputs skips completed stages; changed inputs trigger a new rebuild.
    Standings, podiums, errors and importances are published to ``release`` atomically.
    """
    data = RaceData(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    data.check(INPUT_TABLES)
    rebuild_id = data.state(INPUT_TABLES)
    releases = VersionStore(spark, f"{out_dir}/release")
    if not releases.number() or releases.current()["rebuild"] != rebuild_id:
        fit = _run_stages(data, f"{out_dir}/rebuilds/{rebuild_id}")
        release_name = releases.new_name()
        publish(fit.standings(), fit.model, MONACO, releases.folder(release_name))
        releases.publish({"rebuild": rebuild_id, "tables": release_name})
    return read_release(spark, out_dir, "standings").select(
        *ENTRANT_KEY,
        "adjusted_qualifying_s",
        "pace_s",
        LABEL,
        "is_test",
        PREDICTION_COL,
        POSITION_COL,
    )


def read_release(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read a table, such as ``standings`` or ``podiums``, from the latest release."""
    releases = VersionStore(spark, f"{out_dir}/release")
    release_dir = releases.folder(releases.current()["tables"])
    return StoredTable.open(spark, f"{release_dir}/{table}").read()


def _run_stages(data: RaceData, rebuild_dir: str) -> FitResult:
    """Run the rebuild stages, skipping any whose final output already exists."""
    spark = data.spark
    ledger_table = StoredTable(spark, f"{rebuild_dir}/lap_ledger")
    if not ledger_table.exists():
        load_corrections(data.laps, data.lap_corrections, rebuild_dir)

    features_table = StoredTable(spark, f"{rebuild_dir}/race_features", ENTRANT_KEY)
    if not features_table.exists():
        features = build_validated_race_features(
            data.replacing(laps=get_corrected_laps(ledger_table.read()))
        )
        store_factors(features, rebuild_dir)
        features_table.replace(features)

    examples_table = StoredTable(spark, f"{rebuild_dir}/examples", ENTRANT_KEY)
    if not examples_table.exists():
        examples_table.replace(
            split_examples(
                features_table.read().select(*ENTRANT_KEY, *MONACO.columns), MONACO
            )
        )

    model_path = f"{rebuild_dir}/model"
    if not VersionStore(spark, model_path).number():
        train(examples_table.read(), MONACO).save(spark, model_path)
    return FitResult(examples_table.read(), LapTimeModel.load(spark, model_path))
