"""Versioned document collections on plain parquet.

A collection is a folder of versions. Rows are spread over buckets by
``pmod(xxhash64(id), count)``. The count follows from the size of the rows that
first fill a collection, or replace it; it is saved with the collection, and
upserts keep it. A version holds only the
buckets it rewrote, and a small JSON manifest maps every bucket to the folders
that hold its current rows. Every write attempt has a folder of its own, so
what a crashed one left behind is neither read nor in the way. A version becomes visible only when its
manifest is renamed into place, after all data files are committed, so a
reader never sees a half-written version and no folder that is being read is
ever overwritten.

An upsert rewrites only the buckets its delta touches: it writes the delta,
then appends the surviving old rows of those buckets (old minus ids in the
delta), then publishes. Whole documents are replaced by id; nothing is merged
field by field and nothing is deleted. Running the same upsert twice gives the
same rows.

Bookkeeping tables (cursors, rejects) are small full tables written as
numbered versions next to the collections.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Buckets of a collection at least, and at most (its manifest names each). In between, buckets are to hold
# BUCKET_BYTES on disk, so that a small delta leaves most of a large collection as it is.
DEFAULT_BUCKETS = 16
MOST_BUCKETS = 16_384
BUCKET_BYTES = 32 * 1024 * 1024
SPLIT_IN_PLACE = 16
# How many times BUCKET_BYTES a bucket may hold after the first fill, before its rows are spread once more.
ROOM = 2
# Replaced keys that are sent to all tasks at once, at most, and files of a bucket beyond which its rows are gathered again.
MOST_BROADCAST_KEYS = 500_000
MOST_FILES = 8


class _Fs:
    """Minimal access to the Hadoop file system of a path (driver side)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p):
        return p.getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        path = self._path(p)
        return self._fs(path).exists(path)

    def list_names(self, p: str) -> list[str]:
        path = self._path(p)
        fs = self._fs(path)
        if not fs.exists(path):
            return []
        return [s.getPath().getName() for s in fs.listStatus(path)]

    def size(self, p: str) -> int:
        """Bytes of all files in a folder."""
        path = self._path(p)
        return self._fs(path).getContentSummary(path).getLength()

    def size_of_files(self, urls: list[str]) -> int:
        """Bytes of the files with the given URLs, as ``DataFrame.inputFiles`` lists them."""
        paths = [self._jvm.org.apache.hadoop.fs.Path(self._jvm.java.net.URI(url)) for url in urls]
        return sum(self._fs(path).getFileStatus(path).getLen() for path in paths)

    def write_text(self, p: str, text: str) -> None:
        """Write a small file atomically: write a sibling, then rename."""
        final = self._path(p)
        tmp = self._path(p + ".inprogress")
        fs = self._fs(final)
        out = fs.create(tmp, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not fs.rename(tmp, final):
            raise IOError(f"could not publish {p}")

    def read_text(self, p: str) -> str:
        path = self._path(p)
        stream = self._fs(path).open(path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()


def read_small_file(spark: SparkSession, path: str) -> str:
    """The text of a small file on any file system that Spark knows."""
    return _Fs(spark).read_text(path)


def bucket_of(key, buckets: int):
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class CollectionStore:
    """Versioned, bucketed collections under one root folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self._fs = _Fs(spark)

    # ------------------------------------------------------------ manifests
    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _manifest_dir(self, name: str) -> str:
        return f"{self._dir(name)}/_manifest"

    def version(self, name: str) -> int | None:
        """Latest published version of a collection, or None if absent."""
        versions = [int(n[:-5]) for n in self._fs.list_names(self._manifest_dir(name))
                    if n.endswith(".json") and n[:-5].isdigit()]
        return max(versions) if versions else None

    def manifest(self, name: str, version: int | None = None) -> dict | None:
        version = self.version(name) if version is None else version
        if version is None:
            return None
        return json.loads(self._fs.read_text(f"{self._manifest_dir(name)}/{version:06d}.json"))

    def exists(self, name: str) -> bool:
        return self.version(name) is not None

    def _publish(self, name: str, version: int, buckets: dict[int, list[str]],
                 schema: T.StructType, count: int, delta: str | None = None, tag: str | None = None) -> None:
        """``count`` is the collection's number of buckets; ``delta`` the folder of the version's own rows; ``tag`` the
        last named piece of work that the collection holds."""
        body = json.dumps({"version": version, "buckets": {str(k): v for k, v in buckets.items()},
                           "count": count, "delta": delta, "tag": tag, "schema": json.loads(schema.json())}, sort_keys=True)
        self._fs.write_text(f"{self._manifest_dir(name)}/{version:06d}.json", body)

    def _written_buckets(self, folder: str) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in self._fs.list_names(folder)
                      if n.startswith("bucket="))

    # ---------------------------------------------------------------- reads
    def _schema(self, m: dict) -> T.StructType:
        return T.StructType.fromJson(m["schema"])

    def _read_paths(self, paths: list[str], schema: T.StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self._dir_of(p)}" for p in paths])

    def _dir_of(self, rel: str) -> str:
        return f"{self.root}/{rel}"

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Current rows of a collection."""
        m = self.manifest(name, version)
        if m is None:
            raise FileNotFoundError(f"collection {name!r} does not exist under {self.root}")
        paths = [p for _, ps in sorted((int(b), ps) for b, ps in m["buckets"].items()) for p in ps]
        return self._read_paths(paths, self._schema(m))

    def read_written(self, name: str, version: int) -> DataFrame:
        """The rows a version wrote from its delta (not the rows it carried over)."""
        m = self.manifest(name, version)
        rel = m["delta"]
        paths = [f"{rel}/bucket={b}" for b in self._written_buckets(self._dir_of(rel))] if rel else []
        return self._read_paths(paths, self._schema(m))

    # --------------------------------------------------------------- writes
    def ensure(self, name: str, schema: T.StructType) -> bool:
        """Create an empty collection with ``schema`` if absent.

        Returns whether it already existed; an existing collection is never
        altered or migrated.
        """
        if self.exists(name):
            return True
        self._publish(name, 0, {}, schema, self.buckets)
        return False

    def _attempt(self, name: str, version: int) -> str:
        """A new folder for one attempt to write a version."""
        return f"{name}/v={version:06d}-{uuid.uuid4().hex[:12]}"

    def _write_buckets(self, rows: DataFrame, key: str, folder: str, count: int, together: bool = False) -> list[int]:
        """``together`` says that the rows of a bucket lie together already, so that they need not move."""
        placed = rows.withColumn("bucket", bucket_of(key, count))
        # Rebalancing brings a bucket's rows together, so that it gets few
        # files, and at run time splits large buckets over several tasks.
        placed = placed if together else placed.hint("rebalance", "bucket")
        # Ids are random digits, which zstandard stores in half of their length.
        placed.write.mode("errorifexists").option("compression", "zstd").partitionBy("bucket").parquet(folder)
        return self._written_buckets(folder)

    def _first_count(self, files: list[str], count: int) -> int:
        """Buckets for the first rows of a collection, which are expected to take about as much as the files they are made from."""
        expected = count * max(1, -(-self._fs.size_of_files(files) // (BUCKET_BYTES * count)))
        return min(expected, max(count, MOST_BUCKETS))

    def bucket_count(self, name: str, sources: list[DataFrame]) -> int:
        """The buckets that an upsert of rows made from ``sources`` goes to. Rows brought together by them need not move again."""
        m = self.manifest(name)
        return m["count"] if m["buckets"] else self._first_count(sorted({f for df in sources for f in df.inputFiles()}), m["count"])

    def _fill(self, rows: DataFrame, key: str, folder: str, count: int, placed: int | None = None) -> tuple[str, int, list[int]]:
        """Write the rows of a collection that holds none yet: their folder, the count of buckets, and those with rows.

        A large collection gets more than ``count`` buckets at once. What still turns out too large is spread over more,
        which happens once in its life. Up to ``SPLIT_IN_PLACE`` parts, each bucket is split where it is read."""
        first_count = placed or self._first_count(rows.inputFiles(), count)
        room = 1 if first_count == count else ROOM
        count = first_count
        written = self._write_buckets(rows, key, self._dir_of(folder), count, together=placed is not None)
        needed = min(-(-self._fs.size(self._dir_of(folder)) // BUCKET_BYTES), MOST_BUCKETS) if written else 0
        if needed <= room * count:
            return folder, count, written
        parts = -(-needed // count)
        if parts <= SPLIT_IN_PLACE:
            needed = parts * count  # a multiple, so that the rows of a new bucket come from one old bucket
        first = self.spark.read.schema(rows.schema).parquet(*[self._dir_of(f"{folder}/bucket={b}") for b in written])
        return f"{folder}-spread", needed, self._write_buckets(first, key, self._dir_of(f"{folder}-spread"), needed,
                                                                         together=parts <= SPLIT_IN_PLACE)

    def read_for(self, name: str, keys: DataFrame, key: str = "id") -> DataFrame:
        """Current rows of the buckets that ``keys`` (column ``key``) fall in; other buckets are not read."""
        m = self.manifest(name)
        # At most ``count`` small integers reach the driver.
        wanted = {str(row.b) for row in keys.select(bucket_of(key, m["count"]).alias("b")).distinct().collect()}
        return self._read_paths([p for b, paths in m["buckets"].items() if b in wanted for p in paths], self._schema(m))

    def _keep(self, old: dict[int, list[str]], replaced: DataFrame | None, schema: T.StructType, key: str, folder: str,
              count: int) -> dict[int, str]:
        """Write the rows of ``old`` buckets whose key is not replaced; returns the folder of each bucket that keeps some.

        Buckets are taken in groups with few enough replaced keys to send them to all
        tasks. So old rows are written where they are read, and do not move."""
        if not old:
            return {}
        # At most ``count`` pairs of integers reach the driver.
        keys = dict(replaced.groupBy(bucket_of(key, count)).count().collect())
        groups: list[list[int]] = []
        for b in sorted(old):
            if groups and sum(keys.get(g, 0) for g in [*groups[-1], b]) <= MOST_BROADCAST_KEYS:
                groups[-1].append(b)
            else:
                groups.append([b])
        kept = {}
        for i, group in enumerate(groups):
            rows = self._read_paths([p for b in group for p in old[b]], schema)
            gone = replaced.where(bucket_of(key, count).isin(group))
            few = sum(keys.get(b, 0) for b in group) <= MOST_BROADCAST_KEYS
            together = few and len(rows.inputFiles()) <= MOST_FILES * len(group)
            part = f"{folder}-{i}"
            written = self._write_buckets(rows.join(F.broadcast(gone) if few else gone, key, "left_anti"), key,
                                          self._dir_of(part), count, together=together)
            kept.update(dict.fromkeys(written, part))
        return kept

    def replace(self, name: str, rows: DataFrame, key: str = "id") -> int:
        """Publish ``rows`` as the whole new content of a collection."""
        current = self.version(name)
        version = 1 if current is None else current + 1
        rel, count, written = self._fill(rows, key, f"{self._attempt(name, version)}/delta", self.buckets)
        self._publish(name, version, {b: [f"{rel}/bucket={b}"] for b in written}, rows.schema, count, rel)
        return version

    def upsert(self, name: str, delta: DataFrame, key: str = "id",
               removed_keys: DataFrame | None = None, tag: str | None = None, placed: int | None = None) -> int:
        """Insert or replace whole rows of ``delta`` by ``key``; delete nothing else.

        Every old row whose key is in ``delta`` (or in ``removed_keys``, for
        tables with several rows per key) is replaced by the delta's rows.
        Only the buckets those keys fall in are rewritten: the delta is written
        first, then the old rows of those buckets whose key is not replaced,
        then the manifest. ``tag`` names the work, for example a micro-batch:
        repeating the last one that was named writes nothing. ``placed`` is the
        ``bucket_count`` by which the delta's rows were brought together, if they were.
        """
        m = self.manifest(name)
        if m is None:
            raise FileNotFoundError(f"collection {name!r} does not exist; call ensure first")
        if tag and m.get("tag") == tag:
            return m["version"]
        schema = self._schema(m)
        version = m["version"] + 1
        count, rel = m["count"], self._attempt(name, version)
        delta = delta.select([F.col(f.name) for f in schema.fields])
        if not m["buckets"]:
            folder, count, written = self._fill(delta, key, f"{rel}/delta", count, placed)
            self._publish(name, version, {b: [f"{folder}/bucket={b}"] for b in written}, schema, count, folder, tag or m.get("tag"))
            return version
        touched = self._write_buckets(delta, key, self._dir_of(f"{rel}/delta"), count, together=placed == count)
        written = list(touched)
        replaced = None
        if written:
            replaced = self.spark.read.parquet(
                *[self._dir_of(f"{rel}/delta/bucket={b}") for b in written]).select(key)
        if removed_keys is not None:
            keys = removed_keys.select(F.col(removed_keys.columns[0]).alias(key)).distinct()
            # At most ``count`` small integers reach the driver.
            extra = [r[0] for r in keys.select(bucket_of(key, count).alias("b"))
                     .distinct().collect()]
            touched = sorted(set(touched) | set(extra))
            replaced = keys if replaced is None else replaced.unionByName(keys)
        held = {int(b): list(ps) for b, ps in m["buckets"].items()}
        kept = self._keep({b: held[b] for b in touched if b in held}, replaced, schema, key, f"{rel}/kept", count)
        for b in touched:
            paths = ([f"{rel}/delta/bucket={b}"] if b in written else []) + \
                    ([f"{kept[b]}/bucket={b}"] if b in kept else [])
            if paths:
                held[b] = paths
            else:
                held.pop(b, None)
        self._publish(name, version, held, schema, count, f"{rel}/delta", tag or m.get("tag"))
        return version


class TableVersions:
    """Small full tables (cursors, rejects) kept as numbered versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark)

    def _committed(self, name: str) -> dict[int, str]:
        """The folder of every finished version. Each attempt has its own, so an unfinished one is passed over."""
        base, found = f"{self.root}/{name}", {}
        for n in sorted(self._fs.list_names(base)):
            if n.startswith("v=") and self._fs.exists(f"{base}/{n}/_SUCCESS"):
                found[int(n[2:].split("-")[0])] = f"{base}/{n}"
        return found

    def version(self, name: str) -> int | None:
        return max(self._committed(name), default=None)

    def write(self, name: str, df: DataFrame, partitions: int | None = 1, tag: str | None = None) -> int:
        """Write ``df`` as the next version of ``name``; returns its number.

        ``tag`` names the work, in letters, digits and dots; if a version holds it already, nothing is written."""
        for version, folder in self._committed(name).items() if tag else ():
            if f"-{tag}-" in folder.rsplit("/", 1)[1]:
                return version
        current = self.version(name)
        version = 1 if current is None else current + 1
        out = df.coalesce(partitions) if partitions else df
        out.write.mode("errorifexists").parquet(f"{self.root}/{name}/v={version:06d}-{f'{tag}-' if tag else ''}{uuid.uuid4().hex[:12]}")
        return version

    def read(self, name: str, version: int | None = None) -> DataFrame:
        folders = self._committed(name)
        if not folders:
            raise FileNotFoundError(f"table {name!r} has no version under {self.root}")
        return self.spark.read.parquet(folders[max(folders) if version is None else version])

    def read_all(self, name: str, schema: T.StructType) -> DataFrame:
        """Union of every committed version (for append-only tables like rejects)."""
        paths = list(self._committed(name).values())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
