"""Incremental propagation of lap corrections to the stored feature table.

A correction affects more than that driver's mean: it can change the dominant compound or put
another car's lap in clean air, and other races may use its race as history or as half of a wet/dry
pair. Each load therefore recomputes whole races, but only those that depend on a corrected race.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.distributed.joins import filter_by_races, collect_distinct_if_small
from lapwise.distributed.workspace import materialize, resolve_output_dir, scratch_scope
from lapwise.functions.laps import is_race_session
from lapwise.keys import ENTRANT_KEY, LAP_KEY, RACE_KEY
from lapwise.operators import corrections, features
from lapwise.plans.loading import split_into_batches
from lapwise.sources.inputs import RaceData
from lapwise.sources.tables import StoredTable, store


class CorrectedFeatures:
    """An incrementally updated feature table and its state tables, stored under ``output_path``.

    Laps and the other inputs are snapshotted when the directory is first used.
    """

    def __init__(self, data: RaceData, output_path: str):
        self._data = data
        self._ledger = StoredTable(data.spark, f"{output_path}/lap_ledger", LAP_KEY)
        self._done = StoredTable(
            data.spark, f"{output_path}/corrections_done", ["correction_id"]
        )
        self._original = StoredTable(
            data.spark, f"{output_path}/original_features", ENTRANT_KEY
        )
        self._current = StoredTable(
            data.spark, f"{output_path}/race_features", ENTRANT_KEY
        )
        self._links = materialize(features.get_lap_dependencies(data))
        if not self._current.exists():
            self._ledger.replace(
                corrections.build_initial_ledger(
                    data.laps, data.lap_corrections.limit(0)
                )
            )
            self._original.replace(
                features.race_features(self._corrected(self._ledger.read()))
            )
            self._current.replace(self._original.read())

    def load(self, batch: DataFrame) -> None:
        """Apply the corrections in ``batch`` that have not been processed yet.

        Every step is idempotent and corrections are marked as processed last, so the next run
        completes an interrupted load.
        """
        if self._done.exists():
            batch = batch.join(self._done.read(), "correction_id", "left_anti")
        with scratch_scope():
            pending = materialize(batch)
            if pending.isEmpty():
                return
            affected_races = materialize(
                features.get_dependent_races(
                    self._links, pending.where(is_race_session())
                )
            )
            ledger = self._amend_ledger(pending, affected_races)
            lap_features = features.build_features_for_races(
                self._corrected(ledger), affected_races, features.LAP_FEATURES
            )
            non_lap_features = filter_by_races(
                self._current.read(), affected_races
            ).drop(*features.LAP_FEATURES)
            self._current.upsert(non_lap_features.join(lap_features, ENTRANT_KEY))
            self._done.upsert(pending.select("correction_id").distinct())

    def changes(self) -> DataFrame:
        """Return the old and new value of every feature changed by the corrections so far."""
        old = self._original.read()
        new = self._current.read()
        return features.diff_features(old, new, features.LAP_FEATURES)

    def _amend_ledger(self, pending: DataFrame, affected_races: DataFrame) -> DataFrame:
        """Upsert the corrections and return a ledger with all laps ``affected_races`` depend on.

        The few corrected laps are merged once and persisted. Each use of the result then scans
        the remaining laps once, whereas reading the stored table would scan them twice.
        """
        touched_laps, untouched_laps = self._ledger.split(pending)
        source_races = self._links.join(affected_races, RACE_KEY, "left_semi").select(
            "source"
        )
        if (
            race_ids := collect_distinct_if_small(
                pending.select(*RACE_KEY).union(source_races), "race_id"
            )
        ) is not None:
            touched_laps = touched_laps.where(F.col("race_id").isin(race_ids))
        snapshot = materialize(touched_laps)
        self._ledger.upsert(corrections.correction_changes(snapshot, pending))
        # The stored table ignores upserted rows with a null in any key column.
        upserted_laps = self._ledger.just_written().dropna(subset=LAP_KEY)
        return untouched_laps.unionByName(
            snapshot.join(upserted_laps, LAP_KEY, "left_anti")
        ).unionByName(upserted_laps)

    def _corrected(self, ledger: DataFrame) -> RaceData:
        return self._data.replacing(laps=corrections.get_corrected_laps(ledger))


def propagate_lap_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Propagate lap corrections to the feature table and return every feature that changed.

    Corrections are applied in ``loads`` batches, and later runs process only new corrections.
    Writes ``race_features``, ``changed_races`` and the state tables under ``corrected``.
    """
    data = RaceData(spark, data_dir)
    output_path = f"{resolve_output_dir(spark, out_dir)}/corrected"
    table = CorrectedFeatures(data, output_path)
    for batch in split_into_batches(data.lap_corrections, "correction_id", loads):
        table.load(batch)
    changes = materialize(table.changes())
    store(
        changes.groupBy(*RACE_KEY).agg(F.count("*").alias("n_changes")),
        f"{output_path}/changed_races",
    )
    return changes
