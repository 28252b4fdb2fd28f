"""Session settings and shared-folder resolution.

Jobs that write (collections, rejects, cursors, stream checkpoints) put their
output under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be on storage every executor can reach; the library never picks a
machine-local folder on a cluster. Only a ``local[...]`` session without the
setting gets a private temporary folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on. Timestamps are UTC throughout; adaptive execution
# coalesces small shuffles and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",  # of a key that stored JSON repeats, the last value counts
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need (UTC, adaptive execution)."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``).
    A local session without one gets a fresh temporary folder; any other
    session without one is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage the "
            "executors can all reach")
    root = tempfile.mkdtemp(prefix="reelsync-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/reelsync/{name}-{uuid.uuid4().hex[:12]}"


def ship_python_helpers() -> None:
    """Send the library's per-row helper modules with the UDFs that call them.

    Pandas UDFs and ``mapInPandas`` functions reference the stemmers, the
    analyzer chain and the delivery transports. Registering those modules for
    pickling by value ships their code inside the task, so executors only need
    PySpark, not an installed copy of this library.
    """
    from pyspark import cloudpickle

    from reelsync import schemas
    from reelsync.functions import stemmers, text
    from reelsync.operators import delivery
    for module in (schemas, stemmers, text, delivery):
        cloudpickle.register_pickle_by_value(module)
