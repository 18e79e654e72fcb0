"""An upserted snapshot kept as a log of per-micro-batch changes.

A stateful streaming aggregation in update mode emits, per micro-batch, the
new totals of the keys that changed.  Each micro-batch is written to its own
folder, changes/batch_id=<n>, replacing that folder if the batch is replayed
after a failure, so a replay never double-counts.  The current snapshot is,
per key, the row of the highest batch id.  Write cost follows the changed keys,
not the snapshot size; `compact` folds the history into a base snapshot.

The parameters a query was started with are stored beside its output, and a
restart with different parameters is refused.
"""

from __future__ import annotations

import json
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.sources import storage


def check_params(spark: SparkSession, folder: str, params: dict) -> None:
    """Store params on first start; refuse a restart that changes them."""
    path = f"{folder}/_params.json"
    text = json.dumps(params, sort_keys=True)
    if not storage.create_text(spark, path, text):
        stored = storage.read_text(spark, path)
        if json.loads(stored) != json.loads(text):
            raise ValueError(f"output {folder} was started with {stored}; refusing to restart with {text}")


def change_writer(folder: str):
    """A foreachBatch function writing each micro-batch's rows to its own batch folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/changes/batch_id={batch_id}")

    return write


def _latest_base(spark: SparkSession, folder: str) -> tuple[str, int] | None:
    names = [n for n in storage.list_names(spark, f"{folder}/base") if n.startswith("upto=")]
    if not names:
        return None
    upto = max(int(n.split("=", 1)[1]) for n in names)
    return f"{folder}/base/upto={upto}", upto


def read_latest(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The snapshot: per key, the row of the highest batch id, over the latest base and later batches.

    Change batches at or below the base's batch id are pruned by the
    batch_id partition filter and never read.
    """
    base = _latest_base(spark, folder)
    changes = None
    if storage.exists(spark, f"{folder}/changes"):
        changes = spark.read.parquet(f"{folder}/changes")
        if base is not None:
            changes = changes.where(F.col("batch_id") > F.lit(base[1]))
    if base is not None:
        based = spark.read.parquet(base[0]).withColumn("batch_id", F.lit(base[1]))
        changes = based if changes is None else based.unionByName(changes, allowMissingColumns=True)
    if changes is None:
        raise FileNotFoundError(f"no snapshot under {folder}")
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def compact(spark: SparkSession, folder: str, keys: list[str]) -> int | None:
    """Fold the base and all change batches so far into a new base; returns its batch id.

    Readers switch to the new base when its folder is complete (it is written
    under a hidden name and then renamed), and stop reading older batches.
    """
    if not storage.exists(spark, f"{folder}/changes"):
        return None
    top = spark.read.parquet(f"{folder}/changes").agg(F.max("batch_id")).first()[0]
    if top is None:
        return None
    snapshot = read_latest(spark, folder, keys)
    hidden = f"{folder}/base/_upto={top}-{storage.new_suffix()}"
    snapshot.write.mode("errorifexists").parquet(hidden)
    storage.rename(spark, hidden, f"{folder}/base/upto={top}")
    return int(top)


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, not in executor memory; the session's own setting returns afterwards."""
    name, rocks = "spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    before = spark.conf.get(name)
    spark.conf.set(name, rocks)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_to_completion(query) -> None:
    """Wait for an availableNow query and raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
