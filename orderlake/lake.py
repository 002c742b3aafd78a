"""Lake layout and session settings.

Every table, checkpoint and model lives under one lake root, which may be any Hadoop file
system URI (``file:/``, ``hdfs://``, ``s3a://`` ...). Object-store credentials and endpoints are
ordinary ``spark.hadoop.fs.*`` settings of the session, so nothing here names a store.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Settings every job depends on: UTC calendar arithmetic and adaptive execution, which
# coalesces small shuffles and splits skewed join partitions at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state (seen event ids, running aggregates) lives in RocksDB off the JVM heap,
    # with changelog checkpoints so each micro-batch uploads only what changed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each shuffle partition of each stateful step has its own store. RocksDB would reserve megabytes of
    # disk for every one of them, however few rows it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def use_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to a session that may have been built elsewhere."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    for getter in (
        lambda: spark.conf.get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir"),
    ):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value
    return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without one gets a
    fresh folder of its own, which is then also set as the checkpoint folder.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="orderlake-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/orderlake-runs/{name}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class LakePaths:
    """All locations of the lake under one root."""

    root: str

    def _at(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def topic(self) -> str:
        """Folder of topic records, used when no Kafka cluster is configured."""
        return self._at("topic", "orders")

    @property
    def bronze(self) -> str:
        return self._at("bronze", "orders")

    @property
    def silver(self) -> str:
        return self._at("silver", "orders")

    @property
    def bronze_kept(self) -> str:
        """Files and file lists of maintained bronze."""
        return self._at("bronze", "kept")

    @property
    def silver_kept(self) -> str:
        """Files and file lists of maintained silver."""
        return self._at("silver", "kept")

    @property
    def imports_kept(self) -> str:
        """Files and file lists of maintained imports."""
        return self._at("silver", "imports_kept")

    @property
    def silver_imports(self) -> str:
        """Silver lines imported from the export."""
        return self._at("silver", "imports")

    @property
    def quarantine(self) -> str:
        """Topic records that lost fields when decoded."""
        return self._at("bronze", "quarantine")

    @property
    def predictions(self) -> str:
        """Predicted sales of events, as they arrive."""
        return self._at("gold", "sales_predictions")

    @property
    def hourly_sales(self) -> str:
        """Sales of every closed hour, each published once."""
        return self._at("gold", "hourly_sales")

    @property
    def late_sales(self) -> str:
        """Order lines that landed after their hour had closed."""
        return self._at("gold", "late_sales")

    @property
    def gold_sales(self) -> str:
        return self._at("gold", "sales_summary")

    @property
    def gold_customers(self) -> str:
        return self._at("gold", "customer_sales")

    @property
    def gold_shipping(self) -> str:
        return self._at("gold", "shipping_performance")

    @property
    def model(self) -> str:
        return self._at("models", "sales_forecasting_model")

    def checkpoint(self, query: str) -> str:
        return self._at("checkpoints", query)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table named ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_files(tables_dir: str, name: str) -> str:
    """Pattern that matches the table named ``name``, for streams.

    A table may be one file or a folder of files. Streams take a plain path for a folder, but a pattern for either.
    """
    return table_path(tables_dir, f"{{{name}}}")
