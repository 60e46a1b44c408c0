"""Session helpers: building a local session and locating shared folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES_ROOT_CONF = "spark.contrail.tables.root"


def local_session(app_name: str = "contrail", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder that ``DataFrame.checkpoint`` writes to.

    ``SparkContext.setCheckpointDir`` wins, then ``spark.checkpoint.dir``. A local session
    with neither gets a fresh temporary folder; a cluster must name one that all executors
    share, as a folder of one machine would be missing on the others.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not sc.master.partition("[")[0] == "local":
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="contrail-checkpoints-"))
    return sc.getCheckpointDir()


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    For results that several later steps read, and for plans holding row positions, which
    must read the same in every branch. The copy outlives any executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tables_root(spark: SparkSession) -> str:
    """Root folder of the table store: ``spark.contrail.tables.root`` or the warehouse."""
    root = spark.conf.get(TABLES_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/contrail"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the table store root for one run's side outputs."""
    return f"{tables_root(spark)}/_runs/{name}-{uuid.uuid4().hex[:12]}"
