"""Tables kept in buckets of a key, so that a merge rewrites only the buckets it touches.

Rows are dealt into buckets by the hash that also deals rows to tasks.  So rows that are shuffled
once by their key lie both with their key and with their bucket.  A merge reads the buckets that new rows fall
into, combines old rows and new, and writes these buckets to a new folder.  A log entry then names
the folder of every bucket, so readers see the table before or after a merge and nothing between.
A merge that stops halfway leaves a folder that no entry names, and can simply run again.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.session import new_run_id

LOG = "_merges"
LOG_SCHEMA = "version long, buckets int, folders map<int,string>, note string, hash string"
HASH = "murmur3"    # of the rows in all buckets; tables without this note are dealt anew by their next merge


def merge_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per merge, with its note and the folder of every bucket; empty before the first."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root.rstrip('/')}/{LOG}")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def _newest(spark: SparkSession, root: str) -> dict | None:
    row = merge_log(spark, root).orderBy(F.desc("version")).first()
    return None if row is None else row.asDict()


def newest_version(spark: SparkSession, root: str) -> int:
    """The number of merges so far."""
    return (_newest(spark, root) or {"version": 0})["version"]


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _read(spark: SparkSession, root: str, folders: dict[int, str], schema: T.StructType) -> DataFrame:
    paths = [f"{root}/{folder}/_bucket={bucket}" for bucket, folder in sorted(folders.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def deal_rows(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """``rows`` with equal keys in one task, and each bucket in as few tasks as possible: there are
    as many tasks as Spark has shuffle partitions or a few more, so that one number divides the other."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = next(n for n in itertools.count(max(1, least)) if n % buckets == 0 or buckets % n == 0)
    return rows.repartition(tasks, key)


def read_buckets(spark: SparkSession, root: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """The whole table after its last merge, or after merge number ``version``; empty before the first."""
    log = merge_log(spark, root)
    row = (log if version is None else log.where(F.col("version") == version)).orderBy(F.desc("version")).first()
    return _read(spark, root.rstrip("/"), row["folders"] if row else {}, schema)


def merge_into_buckets(spark: SparkSession, root: str, new: DataFrame, key: str,
                       combine: Callable[[DataFrame], DataFrame], schema: T.StructType, buckets: int = 64,
                       note: str | Callable[[], str] = "") -> dict[int, str]:
    """Merges ``new`` rows and returns the rewritten buckets with their folder.

    ``combine`` gets the old and new rows of whole keys and returns the rows to keep, in
    ``schema``; it must give the same when it sees rows again, so that merges can be repeated.
    ``buckets`` counts for a new table; an existing one keeps its number.  Rows are shuffled once,
    by their key, and ``combine`` should group them by it.  A ``note`` for the log may be a function,
    called after the write.
    """
    root = root.rstrip("/")
    newest = _newest(spark, root) or {"version": 0, "buckets": buckets, "folders": {}, "hash": HASH}
    bucket = F.pmod(F.hash(key), F.lit(newest["buckets"])).alias("_bucket")
    folder = f"m{newest['version'] + 1:06d}-{new_run_id()}"
    stored = T.StructType([*schema.fields, T.StructField("_bucket", T.IntegerType())])
    dealt = lambda rows: deal_rows(rows.select(*schema.fieldNames()), key, newest["buckets"])

    def write(rows: DataFrame, path: str) -> tuple[DataFrame, set[int]]:
        rows.select(*schema.fieldNames(), bucket).write.option("compression", "zstd").partitionBy("_bucket").parquet(path)
        written = spark.read.schema(stored).parquet(path)
        return written.drop("_bucket"), {r["_bucket"] for r in written.select("_bucket").distinct().collect()}

    touched: set[int] = set()
    if newest["folders"]:
        # New rows are stored first: they tell which buckets to read, and are computed only once.
        staged = f"{root}/_new/{folder}"
        new, touched = write(dealt(new), staged)
        if touched and newest["hash"] != HASH:
            touched |= set(newest["folders"])
        old = _read(spark, root, {b: f for b, f in newest["folders"].items() if b in touched}, schema)
        _, written = write(combine(dealt(old.unionByName(new))), f"{root}/{folder}") if touched else (None, set())
        _remove(spark, staged)
    else:
        _, written = write(combine(dealt(new)), f"{root}/{folder}")
    folders = {b: f for b, f in newest["folders"].items() if b not in touched} | dict.fromkeys(written, folder)
    now = HASH if touched or not newest["folders"] else newest["hash"]
    entry = (newest["version"] + 1, newest["buckets"], folders, note() if callable(note) else note, now)
    spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{LOG}")
    return dict.fromkeys(written, folder)
