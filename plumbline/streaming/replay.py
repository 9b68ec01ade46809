"""Replay historical data through a landing directory to backfill or test a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, lit, pmod, rand

from plumbline.schema import SEED
from plumbline.sources.csv_files import restore_files
from plumbline.sources.workspace import exists, make_folder, move_into, scratch_folder

NUM_DELIVERIES = 3


class Replay:
    """Stages files and moves them into `landing` one delivery at a time."""

    def __init__(self, spark: SparkSession):
        folder = scratch_folder(spark)
        self._spark = spark
        self._waiting = f"{folder}/waiting"
        self.landing = f"{folder}/landing"
        make_folder(spark, self.landing)

    @classmethod
    def of_rows(cls, df: DataFrame, seed: int = SEED) -> "Replay":
        """Stage rows as Parquet files, assigning each row to a random delivery.

        This simulates late, out-of-order data with duplicates spread across deliveries.
        """
        replay = cls(df.sparkSession)
        # Streams read each file in one task, so repartition inputs that have few large partitions.
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < parallelism:
            df = df.repartition(parallelism)
        deliveries_df = df.withColumn("delivery", floor(rand(seed) * NUM_DELIVERIES))
        deliveries_df.write.partitionBy("delivery").parquet(replay._waiting)
        return replay

    @classmethod
    def of_csv_lines(cls, lines_df: DataFrame) -> "Replay":
        """Stage archived CSV lines as their original files, assigning each file to one delivery."""
        replay = cls(lines_df.sparkSession)
        deliveries_df = lines_df.withColumn(
            "delivery", pmod("file_id", lit(NUM_DELIVERIES))
        )
        restore_files(deliveries_df, replay._waiting, ["delivery"])
        return replay

    def deliver(self, delivery: int) -> None:
        """Move a delivery's staged files, if any, into the landing directory."""
        staged_path = f"{self._waiting}/delivery={delivery}"
        if exists(self._spark, staged_path):
            move_into(self._spark, staged_path, self.landing)


def run_replay(job: Callable[..., DataFrame], *replays: Replay) -> DataFrame:
    """Run `job` on the landing directories after each delivery and return its final result."""
    for delivery in range(NUM_DELIVERIES):
        for replay in replays:
            replay.deliver(delivery)
        result = job(*[replay.landing for replay in replays])
    return result
