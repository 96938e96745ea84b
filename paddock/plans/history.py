"""The delivery history as cleaned, validated and stored tables, computed in one pass.

The load jobs apply drops one at a time against storage. Analyses need only the
resulting contents, and those follow directly from the archived drops: a keyed
merge leaves the latest accepted row per key, a race replacement leaves each
race's rows from the latest drop holding it. ``DropHistory`` builds those
contents as lazy DataFrames over the archive, every drop at once, so an
analysis over "the table after the last drop" is one Spark job rather than a
driver loop of loads and re-reads. The stateful jobs are tested to agree.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..datasets import DATASETS
from ..operators.keyed import latest_group_wins, latest_per_key, validate_keyed_batch
from ..sources.archive import read_archive
from . import marts
from .cleaning import clean


class DropHistory:
    """Cleaned views over an archive folder of raw datasets (one Parquet table each)."""

    def __init__(self, spark: SparkSession, archive_dir: str, data_source: str = "archive",
                 clock: _dt.datetime | str | None = None):
        self.spark = spark
        self.archive_dir = archive_dir
        self.data_source = data_source
        self.clock = clock

    # raw and cleaned rows -------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_archive(self.spark, self.archive_dir, name)

    def cleaned(self, name: str) -> DataFrame:
        """Cleaned rows of every drop, each with its ``file_date``."""
        return clean(self.raw(name), name, self.data_source, None, self.clock)

    def newest_date(self, name: str):
        """The newest drop date of a dataset, as a scalar subquery column."""
        return self.raw(name).select(F.max("file_date")).scalar()

    def snapshot(self, name: str) -> DataFrame:
        """Cleaned dimension rows of every drop, each id once per drop."""
        ds = DATASETS[name]
        return self.cleaned(name).dropDuplicates(["file_date", ds.id_column])

    def newest_snapshot(self, name: str) -> DataFrame:
        """Cleaned dimension rows of the newest drop, each id once."""
        return self.newest(name).dropDuplicates([DATASETS[name].id_column])

    def newest(self, name: str) -> DataFrame:
        """Cleaned dimension rows of the newest drop, repeats kept."""
        return self.cleaned(name).where(F.col("file_date") == self.newest_date(name))

    def drop_snapshot(self, name: str, file_date: str) -> DataFrame:
        ds = DATASETS[name]
        rows = self.cleaned(name).where(F.col("file_date") == F.lit(file_date))
        return rows.dropDuplicates([ds.id_column])

    # keyed facts ----------------------------------------------------------
    def validated(self, name: str) -> tuple[DataFrame, DataFrame]:
        """(accepted, rejected) rows of every drop under the keyed-load rules."""
        ds = DATASETS[name]
        return validate_keyed_batch(self.cleaned(name), ds.required, ds.merge_key, ds.pair_key)

    def accepted(self, name: str) -> DataFrame:
        return self.validated(name)[0]

    def rejected(self, name: str) -> DataFrame:
        return self.validated(name)[1]

    def stored_upsert(self, name: str) -> DataFrame:
        """The cleaned table after merging every drop by key, oldest first."""
        return latest_per_key(self.accepted(name), DATASETS[name].merge_key)

    def replace_batches(self, name: str) -> DataFrame:
        """Replace-mode batches: cleaned rows with a race id, repeats kept."""
        return self.cleaned(name).where(F.col("race_id").isNotNull())

    def stored_replace(self, name: str) -> DataFrame:
        """The cleaned table after replacing, drop by drop, the races each drop holds."""
        return latest_group_wins(self.replace_batches(name), ("race_id",))

    # marts ----------------------------------------------------------------
    def _dims_by_drop(self):
        return tuple(self.cleaned(name) for name in ("races", "circuits", "drivers", "constructors"))

    def race_results_by_drop(self, with_team_id: bool = False) -> DataFrame:
        """race_results of every drop: each drop's accepted results with its own snapshots."""
        races, circuits, drivers, constructors = self._dims_by_drop()
        return marts.race_results(self.accepted("results"), races, circuits, drivers, constructors,
                                  by_drop=True, clock=self.clock, with_team_id=with_team_id)

    def race_results_history(self, with_team_id: bool = False) -> DataFrame:
        """Wide results merged drop by drop on (race_id, driver_id): latest row per pair."""
        return latest_per_key(self.race_results_by_drop(with_team_id), ("race_id", "driver_id"))

    def race_results_replace_history(self) -> DataFrame:
        """Wide results where each drop's joined rows replace its races' rows."""
        races, circuits, drivers, constructors = self._dims_by_drop()
        joined = marts.race_results(self.replace_batches("results"), races, circuits, drivers,
                                    constructors, by_drop=True, clock=self.clock)
        return latest_group_wins(joined, ("race_id",))

    def scored_results(self) -> DataFrame:
        """Top-ten finishes of the stored results, named from the newest snapshots."""
        return marts.scored_results(
            self.stored_upsert("results"), self.newest("drivers"), self.newest("constructors"),
            self.newest("races"),
        )

    def scored_table(self) -> DataFrame:
        """The merged scored table after every drop: names and season from the
        inserting drop, position, points and score from the latest, and whether a
        later drop matched (``updated``)."""
        from ..operators.keyed import first_and_latest

        sources = self.scored_sources_by_drop().withColumn("points", F.col("points").cast("int"))
        merged = first_and_latest(sources, ("driver_id", "race_id"),
                                  ["race_year", "team_name", "driver_name"],
                                  ["position", "points", "calculated_points"])
        return merged.withColumn("updated", F.col("_versions") > 1).select(
            "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
            "calculated_points", "updated",
        )

    def scored_sources_by_drop(self) -> DataFrame:
        """Each drop's top-ten finishes with ids, named from that drop's snapshots."""
        return marts.scored_results(
            self.accepted("results"), self.cleaned("drivers"), self.cleaned("constructors"),
            self.cleaned("races"), with_ids=True, by_drop=True,
        )

