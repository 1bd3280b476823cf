"""A versioned Parquet table store with atomic replace on plain files.

A Parquet overwrite deletes the old files before the new ones exist, so a
failed run leaves no readable table, and a job cannot overwrite its own input.
The store avoids both with two rules:

* every write goes to a fresh folder under ``<root>/<table>/``;
* the data becomes visible only when the table's next log file exists.

A log file ``<root>/<table>/_log/<number>.json`` lists the folders that make up
the whole table at that moment, so a reader opens the newest file and no other,
however many there are.  It is renamed into place and never replaced: of two
writers that finish together, the second adds its change to the other's.

A table holds one whole version, or the newest folder of each partition value,
or all appended batches.  Each entry carries a free-form note, stored in the
same file as the data it describes, which is what makes restarts lose or double
nothing.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Hidden copy of the partition column used for the folder layout, so that the
# data files keep the real column and leaf folders read back on their own.
_PART_DIR_COL = "_part"


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Version:
    """One folder of a table: a whole ``table``, a ``partition`` value's rows or an appended ``batch``.

    ``path`` is None for a partition without rows; ``siblings`` counts the partitions written to the same folder.
    """

    table: str
    version: str
    path: str | None
    rows: int
    note: str | None = None
    schema_json: str | None = None
    kind: str = "table"
    part: str | None = None
    siblings: int = 0


class TableStore:
    """Versioned tables under ``root`` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- log ------------------------------------------------------------------
    def _hadoop(self, table: str):
        """The JVM, the table's log folder and its file system (any scheme)."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}/_log")
        return jvm, folder, folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _newest(self, table: str) -> tuple[int, list[Version]]:
        """Number and entries of the newest log file; 0 and none before the first commit."""
        jvm, folder, files = self._hadoop(table)
        if not files.exists(folder):
            return 0, []
        names = [f.getPath().getName() for f in files.listStatus(folder)]
        numbers = [int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()]
        if not numbers:
            return 0, []
        stream = files.open(jvm.org.apache.hadoop.fs.Path(folder, f"{max(numbers):012d}.json"))
        try:
            state = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return max(numbers), [Version(table=table, schema_json=state["schemas"][e.pop("schema")], **e) for e in state["entries"]]

    def _commit(self, table: str, added: list[Version]) -> None:
        """Make ``added`` visible: a whole table replaces all, a partition its value's rows, a batch nothing."""
        jvm, folder, files = self._hadoop(table)
        hadoop = jvm.org.apache.hadoop.fs
        draft = hadoop.Path(folder, f".draft-{uuid.uuid4().hex}")
        context = hadoop.FileContext.getFileContext(folder.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        while True:
            number, entries = self._newest(table)
            replaced = {v.part for v in added if v.kind == "partition"}
            kept = [] if any(v.kind == "table" for v in added) else [v for v in entries if v.kind != "partition" or v.part not in replaced]
            schemas: dict[str, int] = {}
            rows = []
            for v in kept + added:
                row = {k: x for k, x in asdict(v).items() if k not in ("table", "schema_json")}
                rows.append({**row, "schema": schemas.setdefault(v.schema_json, len(schemas))})
            stream = files.create(draft, True)
            stream.write(json.dumps({"schemas": list(schemas), "entries": rows}).encode())
            stream.close()
            target = hadoop.Path(folder, f"{number + 1:012d}.json")
            try:
                context.rename(draft, target, jvm.java.lang.reflect.Array.newInstance(jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename"), 0))
                return
            except Py4JJavaError:
                if not files.exists(target):
                    raise

    def entries(self, table: str) -> list[Version]:
        """The folders that make up ``table`` now, in the order in which they were committed."""
        return self._newest(table)[1]

    def exists(self, table: str) -> bool:
        return bool(self.entries(table))

    def _written_rows(self, path: str, schema: T.StructType) -> int:
        """Rows in the Parquet files under ``path`` (answered from the footers); 0 when it holds no file."""
        return self.spark.read.schema(schema).parquet(path).count()

    # -- whole-table versions -------------------------------------------------
    def replace(self, table: str, df: DataFrame, partition_by: str | None = None, note: dict | None = None) -> Version:
        """Write ``df`` as the new version of ``table`` and commit it; returns the version.

        The row count is read back from the written Parquet files, which
        Spark answers from the file footers without scanning the data.
        ``note`` changes atomically with the data (streams keep their last
        applied batch id there).
        """
        version = _new_version()
        path = f"{self.root}/{table}/v-{version}"
        if partition_by:
            # Cluster rows by partition value so each partition gets few files;
            # adaptive execution splits a partition that is too large for one task.
            df.hint("rebalance", partition_by).write.mode("errorifexists").partitionBy(partition_by).parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)
        written = Version(table, version, path, self._written_rows(path, df.schema), json.dumps({"partition_by": partition_by, **(note or {})}), df.schema.json())
        self._commit(table, [written])
        return written

    def current(self, table: str) -> Version | None:
        """The whole version that ``table`` holds, if it is kept as one."""
        return next((v for v in self.entries(table) if v.kind == "table"), None)

    def current_note(self, table: str) -> dict:
        """The note committed with the current version of ``table`` ({} when none)."""
        cur = self.current(table)
        return json.loads(cur.note) if cur is not None and cur.note else {}

    def read_version(self, version: Version) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(version.schema_json))
        return self.spark.read.schema(schema).parquet(version.path).select(*schema.names)

    def read(self, table: str) -> DataFrame:
        """The newest committed state of ``table`` (whole version, partitions or appended batches)."""
        entries = self.entries(table)
        if not entries:
            raise FileNotFoundError(f"table {table!r} has no committed version in {self.root}")
        if entries[-1].kind == "table":
            return self.read_version(entries[-1])
        return self._read_parts(entries) if entries[-1].kind == "partition" else self._read_batches(entries)

    # -- partition-level versions ----------------------------------------------
    def _write_parts(self, df: DataFrame, path: str, clustered: bool = False) -> dict[str, int]:
        """Write ``df`` with one folder per value of its folder column; returns rows per value."""
        (df if clustered else df.hint("rebalance", _PART_DIR_COL)).write.mode("errorifexists").partitionBy(_PART_DIR_COL).parquet(path)
        written = self.spark.read.schema(T.StructType([T.StructField(_PART_DIR_COL, T.StringType())])).parquet(path)
        return {str(r[_PART_DIR_COL]): int(r["count"]) for r in written.groupBy(_PART_DIR_COL).count().collect()}

    def replace_partitions(self, table: str, df: DataFrame, column: str, values: list[str], clustered: bool = False) -> dict[str, int]:
        """Replace exactly the partitions ``values`` of ``column`` with the rows of ``df``.

        ``df`` must hold rows only for those values.  A listed value without
        rows ends with no rows.  Until the log file is in place, readers keep
        seeing every partition's previous rows.  Returns rows per partition.
        ``clustered`` says that few tasks hold rows of the same value, so that
        they are written as they are, without another shuffle.
        """
        version = _new_version()
        path = f"{self.root}/{table}/p-{version}"
        counts = self._write_parts(df.withColumn(_PART_DIR_COL, df[column].cast("string")), path, clustered)
        wanted = [str(v) for v in values]
        unexpected = set(counts) - set(wanted)
        if unexpected:
            raise ValueError(f"rows outside the replaced partitions: {sorted(unexpected)[:5]}")
        schema_json = df.schema.json()
        self._commit(table, [
            Version(table, version, f"{path}/{_PART_DIR_COL}={v}" if counts.get(v) else None, counts.get(v, 0), None, schema_json, "partition", v, len(counts))
            for v in wanted
        ])
        return {v: counts.get(v, 0) for v in wanted}

    def read_partitions(self, table: str, values: list[str] | None = None) -> DataFrame:
        """Newest rows of every partition, or only of the partitions ``values``."""
        return self._read_parts([v for v in self.entries(table) if v.kind == "partition"], values)

    def _read_parts(self, current: list[Version], values: list[str] | None = None) -> DataFrame:
        """When one folder holds every wanted partition and no replaced one, it is read as one path; otherwise the partitions' own folders are."""
        if not current:
            return self.spark.createDataFrame([], "id long").limit(0)
        schema = T.StructType.fromJson(json.loads(max(current, key=lambda v: v.version).schema_json))
        wanted = None if values is None else {str(x) for x in values}
        chosen = [v for v in current if v.path and (wanted is None or v.part in wanted)]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        if len({v.version for v in chosen}) == 1 and len(chosen) == chosen[0].siblings:
            return self.spark.read.schema(schema).parquet(chosen[0].path.rsplit("/", 1)[0]).select(*schema.names)
        # Leaf folders read together (each is its own root, so no partition column is inferred).
        return self.spark.read.schema(schema).parquet(*sorted(v.path for v in chosen))

    # -- append-only batches ---------------------------------------------------
    def append(self, table: str, df: DataFrame, note: dict | None = None) -> Version:
        """Append ``df`` as one committed batch; ``note`` is stored with the commit."""
        version = _new_version()
        path = f"{self.root}/{table}/b-{version}"
        df.write.mode("errorifexists").parquet(path)
        batch = Version(table, version, path, self._written_rows(path, df.schema), json.dumps(note or {}), df.schema.json(), "batch")
        self._commit(table, [batch])
        return batch

    def append_parts(self, table: str, df: DataFrame, column: str, notes: dict[str, dict]) -> None:
        """Append ``df`` in one pass, as one committed batch per value of the text column ``column``.

        ``notes`` maps each value to its batch's note, in commit order.  The column itself isn't stored.
        All batches become visible together; a value without rows is a batch without rows.
        """
        version = _new_version()
        path = f"{self.root}/{table}/b-{version}"
        counts = self._write_parts(df.withColumnRenamed(column, _PART_DIR_COL), path)
        schema_json = df.drop(column).schema.json()
        self._commit(table, [
            Version(table, f"{version}-{i:06d}", f"{path}/{_PART_DIR_COL}={value}", counts.get(value, 0), json.dumps(note), schema_json, "batch")
            for i, (value, note) in enumerate(notes.items())
        ])

    def batches(self, table: str) -> list[Version]:
        return [v for v in self.entries(table) if v.kind == "batch"]

    def read_batches(self, table: str) -> DataFrame:
        return self._read_batches(self.batches(table))

    def _read_batches(self, batches: list[Version]) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(batches[-1].schema_json))
        paths = [b.path for b in batches if b.rows]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
