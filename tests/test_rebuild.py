"""What must not survive: rows from before a rebuild, and rejected rows that were corrected."""

from __future__ import annotations

from golden import D1, write_archive

from paddock.jobs import loads
from paddock.lake import Lake
from paddock.plans.history import DropHistory
from paddock.sources.drops import ArchiveDrops


def test_replay_of_a_corrected_drop_clears_its_rejected_rows(spark, scratch):
    archive = write_archive(spark, f"{scratch}/archive", drops=(D1,))
    results = spark.read.parquet(f"{archive}/results.parquet")
    broken = results.unionByName(results.limit(1).selectExpr(
        *(f"null as {c}" if c != "file_date" else c for c in results.columns)), allowMissingColumns=True)
    lake = Lake(f"{scratch}/lake")

    def load_results(rows, folder):
        rows.write.parquet(f"{scratch}/{folder}/results.parquet")
        loads.ingest_fact(spark, lake, ArchiveDrops(spark, f"{scratch}/{folder}"), "results", D1, "test")
        return spark.read.parquet(lake.quarantine("results_cleaned")).count()

    assert load_results(broken, "broken") == load_results(results, "corrected") + 1


def test_a_driver_in_every_race_can_be_split(spark, sf0001):
    """With tiny partitions and no broadcast, Spark deals the hot driver to several tasks."""
    small = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1"}
    before = {key: spark.conf.get(key, None) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        wide = DropHistory(spark, sf0001).race_results_by_drop()
        wide.collect()
        assert "skew=true" in wide._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
