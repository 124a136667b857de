"""Session set-up and the shared locations a job writes to.

Jobs never hard-code a folder. Published tables go under the lake root, which
is ``wardlake.lake.root`` when set and otherwise the session's warehouse
folder. Streaming checkpoints and lineage cuts go under the cluster's shared
``spark.checkpoint.dir``; a folder is set only when the session has none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "wardlake.lake.root"


def build_session(app_name: str = "wardlake", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def lake_root(spark: SparkSession) -> str:
    """Folder under which products and bronze tables are published."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir``; only when it is unset (as in a test)
    is ``fallback`` installed as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not fallback:
            raise RuntimeError("spark.checkpoint.dir is not set and no fallback folder was given")
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure that the session has a checkpoint folder.

    A cluster must name a shared one in ``spark.checkpoint.dir``. A local session
    without the setting gets a temporary folder.
    """
    if spark.sparkContext.getCheckpointDir():
        return
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        spark.sparkContext.setCheckpointDir(named)
        return
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardlake-"))


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def literal_rows(spark: SparkSession, rows, schema):
    """A small DataFrame of ``rows`` (tuples in ``schema`` order) built from literals.

    For reports and log entries of a few rows: the rows become one literal
    expression in the plan, so no Python worker is started to serialise them.
    """
    import datetime as _dt

    from pyspark.sql import functions as F

    from wardlake.functions.dates import as_of_literal

    def lit(value, kind):
        if isinstance(value, _dt.datetime):
            return as_of_literal(value).cast(kind)
        return F.lit(value).cast(kind)

    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [
        F.struct(*[lit(v, f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the checkpointed frame.

    Iterative jobs call this each round so their plans stay short and a lost
    executor does not replay earlier rounds.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
