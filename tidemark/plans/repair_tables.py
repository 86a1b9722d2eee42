"""Quarantine repair as a job on written tables.

Each entity has three tables under one folder: ``log`` (one ``batch_id`` folder
per load or repair), and ``quarantine`` and ``state`` (snapshots, the newest
counts).  A repair logs the recovered events first, then brings the state up to
date, and closes the quarantine rows last, so a run that stops halfway is
completed by the next one.  A repair with nothing to do changes no row.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.entities import ENTITIES, EntitySpec
from tidemark.operators import cdc
from tidemark.operators.change_log import identify_copies, mark_busiest, most_events
from tidemark.operators.repair import close_quarantine, repair, replay_repaired
from tidemark.plans.ingest import entity_bronze
from tidemark.plans.silver import change_log_and_quarantine, current_state
from tidemark.session import new_run_dir
from tidemark.sources.scratch import store
from tidemark.streaming import snapshots as snap

LOADED = 0          # batch of the load; repairs follow it


class SilverTables:
    """The change log, quarantine and state tables of one entity under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, spec: EntitySpec):
        self.spark, self.spec, self.folder = spark, spec, f"{folder}/{spec.name}"
        # All events of every repaired key, as long as one repair has found them all.
        self.histories: DataFrame | None = None

    @property
    def log(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/log")

    def newest(self, table: str, before: int = 1 << 62) -> DataFrame:
        """The newest snapshot of a table that is older than batch ``before``."""
        batch = max(b for b in snap.snapshot_ids(self.spark, f"{self.folder}/{table}") if b < before)
        return self.spark.read.parquet(f"{self.folder}/{table}/batch_id={batch}")

    def load(self, root: str) -> None:
        """Write the tables from the landing tables under ``root``; rejected rows are ``NEW``."""
        self.histories = None
        # Log, state and quarantine all start from the change lines, which are slow to parse.
        bronze = store(entity_bronze(self.spark, root, self.spec), "bronze")
        log, rejected = change_log_and_quarantine(self.spark, root, self.spec, bronze)
        snap.write_snapshot(log, f"{self.folder}/log", LOADED)
        # From the source rows, which are far narrower to shuffle than their events in the log.
        snap.write_snapshot(current_state(self.spark, root, self.spec, bronze, count_events=True),
                            f"{self.folder}/state", LOADED)
        rows = identify_copies(rejected, self.spec).select(
            "*", F.lit("NEW").alias("quarantine_status"), F.lit(None).cast("timestamp").alias("reprocessed_at"))
        snap.write_snapshot(rows, f"{self.folder}/quarantine", LOADED)

    def repair(self) -> None:
        """Replay what can be recovered into the log and the state, then close the ``NEW`` rows."""
        # The quarantine is written last: a batch that it lacks was cut short and is written again.
        batch = snap.snapshot_ids(self.spark, f"{self.folder}/quarantine")[-1] + 1
        quarantine = self.newest("quarantine")
        open_lines = quarantine.where((F.col("quarantine_status") == "NEW") & (F.col("_phase") == 1))
        outcome = repair(open_lines.drop("quarantine_status", "reprocessed_at"), self.spec)
        # Rows that cannot be recovered need no outcome of their own: whatever is not fixed is closed as invalid.
        fixed = store(outcome.where(F.col("quarantine_status") == "FIXED"), "fixed")
        log = self.log.where(F.col("batch_id") < batch).drop("batch_id")
        events = replay_repaired(fixed, log)
        snap.write_snapshot(events.select(*[c for c in log.columns if c in events.columns]),
                            f"{self.folder}/log", batch)
        # Stored, the few repaired keys are known to be few, and the log and the state are not shuffled to find them.
        repaired = store(self.log.where(F.col("batch_id") == batch).select(self.spec.key).distinct(), "repaired_keys")
        # The fold reads its events several times, so they are taken out of the log once.
        histories = store(self.log.join(repaired, self.spec.key, "left_semi"), "repaired_histories")
        histories = mark_busiest(histories, self.spec.key, most_events(histories, self.spec.key))
        self.histories = histories if batch == LOADED + 1 else None
        snap.write_snapshot(cdc.refold(self.newest("state", batch), repaired, histories, self.spec),
                            f"{self.folder}/state", batch)
        snap.write_snapshot(close_quarantine(quarantine, fixed), f"{self.folder}/quarantine", batch)

    def replayed(self) -> DataFrame:
        """What each repaired event did to the state: ``APPLIED``, or why it changed nothing."""
        key = self.spec.key
        log = self.log if self.histories is None else self.histories
        repaired = store(log.where(F.col("batch_id") > LOADED).select(key).distinct(), "repaired_keys")
        touched = log.join(repaired, key, "left_semi")
        events = cdc.mark_repeated_deletes(cdc.annotate_actions(touched, self.spec), self.spec)
        action = F.col("action")
        return events.where(F.col("batch_id") > LOADED).select(
            F.lit(self.spec.name).alias("entity"), "file_path", "line_no", F.col(key).alias("entity_key"), "op",
            F.when(action.isin(*cdc.APPLIED), F.lit("APPLIED")).otherwise(action).alias("outcome"))


def repaired_tables(spark: SparkSession, root: str, folder: str | None = None) -> list[SilverTables]:
    """Load and repair the tables of all entities, which do not depend on each other, side by side."""
    target = folder or new_run_dir(spark, "repair")

    def run(spec: EntitySpec) -> SilverTables:
        tables = SilverTables(spark, target, spec)
        tables.load(root)
        tables.repair()
        return tables

    with ThreadPoolExecutor(max_workers=len(ENTITIES)) as pool:
        return list(pool.map(run, ENTITIES.values()))


def quarantine_closeout(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine tables of all entities after repair, one row per rejected row."""
    return reduce(DataFrame.unionByName, [
        t.newest("quarantine").select("quarantine_id", F.lit(t.spec.name).alias("entity"), "file_path", "line_no",
                                      "error_category", "quarantine_status", "reprocessed_at")
        for t in repaired_tables(spark, root)])


def replay_repaired_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every repaired line of the six feeds with what its replay did to the current state."""
    return reduce(DataFrame.unionByName, [t.replayed() for t in repaired_tables(spark, root)])
