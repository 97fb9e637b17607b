"""Stored tables that a failed rewrite leaves as they were.

A table is a folder with two slots, `a` and `b`, for Parquet files, and a
pointer file that names the slot in force.  A rewrite fills the other slot
through Spark's commit protocol and only then replaces the pointer, in one
rename.  So a job that stops half-way, or an executor lost mid-write, changes
nothing for readers, a table can be rewritten from its own rows, and rewriting
it again and again keeps two copies on disk at most.  One writer at a time.

The pointer also keeps a fingerprint of what the table was made from, by which a
later build tells whether it still holds.
"""

from __future__ import annotations

import contextlib
import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTER = "_current"
SLOTS = ("a", "b")
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
PARTITIONS_AT_ONCE = 16


class NoTableError(FileNotFoundError):
    """There is no finished table at a path."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _pointer(spark: SparkSession, path: str) -> dict | None:
    """Slot and fingerprint of the table at `path`; None without one."""
    fs, p = _hadoop_path(spark, f"{path.rstrip('/')}/{POINTER}")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return json.loads(stream.readUTF())
    finally:
        stream.close()


def _point(spark: SparkSession, path: str, content: dict) -> None:
    """Replace the pointer in one step: readers see the old one or the new."""
    fs, new = _hadoop_path(spark, f"{path.rstrip('/')}/{POINTER}.{uuid.uuid4().hex}")
    stream = fs.create(new)
    try:
        stream.writeUTF(json.dumps(content))
    finally:
        stream.close()
    jvm = spark.sparkContext._jvm
    files = jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(getattr(files, "Options$Rename"), 1)
    options[0] = getattr(files, "Options$Rename").OVERWRITE
    context = files.FileContext.getFileContext(new.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(new), fs.makeQualified(files.Path(f"{path.rstrip('/')}/{POINTER}")), options)


def table_complete(spark: SparkSession, path: str) -> bool:
    """True when there is a finished table at `path`."""
    return _pointer(spark, path) is not None


def table_fingerprint(spark: SparkSession, path: str) -> str | None:
    """The fingerprint that the table at `path` was stored with, if any."""
    return (_pointer(spark, path) or {}).get("fingerprint")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table without changing it."""
    pointer = _pointer(spark, path)
    if pointer is None:
        raise NoTableError(f"no finished table at {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/{pointer['slot']}")


@contextlib.contextmanager
def _unsorted_partitions(spark: SparkSession):
    """Tasks keep a file open for each of up to PARTITIONS_AT_ONCE partitions.
    Otherwise Spark sorts all rows by partition first, on disk if they are many."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, max(int(before), PARTITIONS_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def write_table(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = (), fingerprint: str | None = None
) -> None:
    """Replace the table at `path` with `df` (mode 'overwrite') or keep an
    existing one ('ignore').  Until all of `df` is stored, readers get the old
    table; rerunning gives the same table, one copy."""
    spark = df.sparkSession
    current = _pointer(spark, path)
    if mode == "ignore" and current:
        return
    if mode not in ("overwrite", "ignore"):
        raise ValueError(f"mode must be 'overwrite' or 'ignore', not {mode!r}")
    slot = SLOTS[1] if current and current["slot"] == SLOTS[0] else SLOTS[0]
    with _unsorted_partitions(spark):
        df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{slot}", partitionBy=list(partition_by) or None)
    _point(spark, path, {"slot": slot, "fingerprint": fingerprint})


def write_typed(
    df: DataFrame, path: str, schema: T.StructType | str, mode: str = "overwrite", fingerprint: str | None = None
) -> None:
    """Write `df` with exactly the declared columns and types.  An empty
    result still leaves a table, empty, with that schema."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    write_table(df.to(schema), path, mode, fingerprint=fingerprint)


def fingerprint_of(df: DataFrame) -> str:
    """A fingerprint of a table's columns, types and rows: the same for the same
    rows in any order and in any files, repeats counted.

    One pass over the table; each task sends two sums.  Which values are null is
    hashed too, because Spark's hash of several columns skips nulls."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    nulls = [c.isNull() for c in columns]
    sums = [F.sum(F.xxhash64(F.lit(seed), *nulls, *columns).cast("decimal(20,0)")).alias(f"s{seed}") for seed in (1, 2)]
    row = df.agg(F.count(F.lit(1)).alias("n"), *sums).first()
    return hashlib.sha256(repr((df.schema.simpleString(), *map(str, row))).encode()).hexdigest()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, read from the
    session (`spark.checkpoint.dir`, or the context's checkpoint folder)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output under the shared checkpoint folder."""
    return f"{work_root(spark)}/wavescope/{name}-{uuid.uuid4().hex}"


def tables_dir(spark: SparkSession, source: str) -> str:
    """The folder of the tables built from the folder `source`, the same in
    every run; tables of different sources lie apart."""
    return f"{work_root(spark)}/wavescope/tables/{hashlib.md5(source.encode()).hexdigest()}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint folder at spark.checkpoint.dir when the
    setting exists but the context has none yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_root(spark))


def replace_named_table(df: DataFrame, name: str, source: str, **layout) -> DataFrame:
    """Write `df` as the table `name` built from the folder `source`, in place of
    an earlier one, and return the stored table."""
    path = f"{tables_dir(df.sparkSession, source)}/{name}"
    write_table(df, path, **layout)
    return read_table(df.sparkSession, path)


def files_version(spark: SparkSession, path: str) -> str:
    """A version of the files at `path` from their names, sizes and times of
    change.  Spark lists them; nothing is read from them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return fingerprint_of(files.select("path", "length", "modificationTime"))


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...], fingerprint: str | None = None) -> None:
    """Replace those partitions of the table at `path` that `df` has rows of; the
    files of the others stay as they are.  `df` may be made from the table.

    New files are put in place when all of them are written.  If the job stops
    while it does so, some partitions are new and some old, each whole; running
    it again completes the change."""
    spark = df.sparkSession
    pointer = _pointer(spark, path)
    if pointer is None:
        raise NoTableError(f"no finished table at {path}")
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    with _unsorted_partitions(spark):
        writer.parquet(f"{path.rstrip('/')}/{pointer['slot']}")
    if fingerprint != pointer.get("fingerprint"):
        _point(spark, path, pointer | {"fingerprint": fingerprint})
