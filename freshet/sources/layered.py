"""A merge-on-read Parquet table, updated by appending immutable layers instead of rewriting."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from freshet.operators.series import deduplicate
from freshet.sources import files
from freshet.sources.warehouse import COMPRESSION, cluster_for_write

Transform = Callable[[DataFrame], DataFrame]

TOMBSTONE_COLUMN = "is_gone"

# Small Parquet pages let a filter on the sort columns skip nearly all of a file.
_PAGE_ROWS = 2000


def keep_latest_by(*keys: str) -> Transform:
    """Return a merge function that keeps the row with the highest ``batch`` for each key."""
    return lambda df: deduplicate(df, keys, [desc("batch")])


class LayeredTable:
    """A table stored in ``<root>/layers``, partitioned by ``partition_cols``, sorted by ``order``.

    ``merge_fn`` reduces the rows of several layers to the table's current rows. It must give the
    same result whether applied all at once or incrementally. A row marked ``is_gone`` is a
    tombstone that only hides earlier rows.

    Each commit writes one new layer, then a small version file listing the active layers. Its cost
    is therefore proportional to the new data, and it is atomic for readers. Every ``fan_in`` layers
    of one level are compacted into one layer of the next, which keeps the layer count low.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        merge_fn: Transform,
        partition_cols: Sequence[str] = (),
        order: Sequence[str] = (),
        fan_in: int = 16,
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema)
        self._resolve = merge_fn
        self._by = partition_cols
        self._order = order
        self._fan_in = fan_in

    def read(self, prefilter: Transform = lambda df: df) -> DataFrame:
        """Read the current rows. ``prefilter`` may drop whole keys before layers are merged."""
        df = self._resolve(prefilter(self._scan(self._version()["layers"])))
        return (
            df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in df.columns
            else df
        )

    def next_change(self) -> int:
        """Return the lowest ID that the next change can use."""
        return self._version()["change"] + 1

    def append(
        self, change_id: int, build_df: Callable[[], DataFrame], resolved: bool = False
    ) -> None:
        """Commit a change idempotently: each ``change_id`` is applied once, even if retried.

        Set ``resolved`` if the new rows are already merged, which avoids a shuffle unless the
        commit triggers compaction.
        """
        version = self._version()
        if change_id <= version["change"]:
            return
        retained_layers, level = version["layers"], 0
        while (
            sum(layer["level"] == level for layer in retained_layers)
            == self._fan_in - 1
        ):
            retained_layers, level = retained_layers[: 1 - self._fan_in], level + 1
        layer_df = build_df().select(*self.schema.names)
        layers_to_compact = version["layers"][len(retained_layers) :]
        if layers_to_compact:
            layer_df = layer_df.unionByName(self._scan(layers_to_compact))
        if layers_to_compact or not resolved:
            layer_df = self._resolve(layer_df).select(*self.schema.names)
            layer_df = cluster_for_write(layer_df, self._by, self._order)
        elif self._by or self._order:
            layer_df = layer_df.sortWithinPartitions(*self._by, *self._order)

        layer = {"name": f"{change_id}-{uuid.uuid4().hex}", "level": level}
        writer = layer_df.write.option("compression", COMPRESSION)
        writer.option("parquet.page.row.count.limit", _PAGE_ROWS)
        writer.parquet(self._folder(layer), partitionBy=list(self._by) or None)
        temp_path = f"{self.root}/versions/draft-{layer['name']}"
        files.write_json(
            self.spark,
            temp_path,
            {"change": change_id, "layers": [*retained_layers, layer]},
        )
        files.rename(self.spark, temp_path, self._version_file(self._count_versions()))

    def unused_folders(self) -> set[str]:
        """Return compacted or uncommitted layer folders, safe to delete once no reader uses them."""
        names = files.iter_names(self.spark, f"{self.root}/layers")
        active_folders = set(map(self._folder, self._version()["layers"]))
        return {f"{self.root}/layers/{name}" for name in names} - active_folders

    def _folder(self, layer: dict) -> str:
        return f"{self.root}/layers/layer={layer['name']}"

    def _scan(self, layers: Sequence[dict]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if layers:
            reader = reader.option("basePath", f"{self.root}/layers")
        return reader.parquet(*map(self._folder, layers)).select(*self.schema.names)

    def _version_file(self, version_number: int) -> str:
        return f"{self.root}/versions/{version_number}.json"

    def _count_versions(self) -> int:
        """Count versions by exponential search. Numbers are contiguous, so no listing is needed."""

        def is_missing(version_number: int) -> bool:
            return not files.exists(self.spark, self._version_file(version_number))

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, upper_bound // 2, key=is_missing
        )

    def _version(self) -> dict:
        count = self._count_versions()
        if not count:
            return {"change": -1, "layers": []}
        return json.loads(files.read_text(self.spark, self._version_file(count - 1)))
