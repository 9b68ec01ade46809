"""The Bronze, Silver and Gold layers, with an audit trail of every write to them."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set, count, current_timestamp, desc

from plumbline.schema import ID
from plumbline.session import run_concurrently
from plumbline.sources.store import Store
from plumbline.sources.tables import create_local_df
from plumbline.sources.workspace import exists

LAYERS = ("bronze", "silver", "gold")
STREAMED_BRONZE = "bronze_stream"

_HISTORY_TABLE = "load_history"
_HISTORY_SCHEMA = "layer string, load_no int, write_mode string, row_count bigint, replaced_rows bigint"


class Lakehouse(Store):
    """A store whose layers are overwritten on each load. Load history persists across overwrites."""

    def read(self, layer: str, version: int | None = None) -> DataFrame:
        """Read a layer at the given version, defaulting to the latest."""
        return self.table(layer, [ID]).read(version)

    def write(
        self, layer: str, df: DataFrame, load_no: int, mode: str = "overwrite"
    ) -> DataFrame:
        """Overwrite a layer, log the write, and return the layer read back from storage."""
        table = self.table(layer, [ID])
        count_replaced = table.read().count if table.exists() else lambda: 0
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        replaced_count, stored_df = run_concurrently(
            self.spark, count_replaced, lambda: table.replace(observed_df)
        )
        self._record(layer, load_no, mode, observation.get["rows"], replaced_count)
        return stored_df

    def merge(self, layer: str, updates_df: DataFrame, load_no: int) -> DataFrame:
        """Upsert cases into an existing layer, log the write, and return the updated layer."""
        existing_df = self.read(layer)
        upserted_df = self.table(layer, [ID]).upsert(updates_df)
        counts = run_concurrently(
            self.spark,
            upserted_df.count,
            existing_df.join(upserted_df, ID, "left_semi").count,
        )
        self._record(layer, load_no, "merge", *counts)
        return self.read(layer)

    def restore(self, layer: str, version: int) -> DataFrame:
        """Restore an earlier version of a layer by rewriting it as a new load."""
        return self.write(layer, self.read(layer, version), self.next_load(), "restore")

    def history(self) -> DataFrame:
        """Return one row per write: layer, load, mode, rows written and replaced, and timestamp."""
        schema = f"{_HISTORY_SCHEMA}, written_at timestamp"
        if not self._has_history():
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path(_HISTORY_TABLE))

    def last_load(self) -> tuple[int, set[str]]:
        """Return the latest load number (0 if there is none) and the layers it has written."""
        if not self._has_history():
            return 0, set()
        loads_df = (
            self.history().groupBy("load_no").agg(collect_set("layer").alias("layers"))
        )
        latest = loads_df.orderBy(desc("load_no")).first()
        return (latest.load_no, set(latest.layers)) if latest else (0, set())

    def next_load(self) -> int:
        """Return the next load number."""
        return self.last_load()[0] + 1

    def load_for(self, layer: str) -> int:
        """Return the latest load number if that load wrote only upstream layers, else the next."""
        load_no, written_layers = self.last_load()
        is_in_progress = written_layers and written_layers <= set(
            LAYERS[: LAYERS.index(layer)]
        )
        return load_no if is_in_progress else load_no + 1

    def _record(self, *entry: object) -> None:
        (
            create_local_df(self.spark, [entry], _HISTORY_SCHEMA)
            .withColumn("written_at", current_timestamp())
            .write.parquet(self.path(_HISTORY_TABLE), mode="append")
        )

    def _has_history(self) -> bool:
        return exists(self.spark, self.path(_HISTORY_TABLE))
