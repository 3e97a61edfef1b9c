"""Helpers for persisting results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cellarflow-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a table to truncate its lineage, preserving its partitions and ordering."""
    get_checkpoint_root(table.sparkSession)
    return table.checkpoint()


def materialize_and_free_shuffles(table: DataFrame) -> DataFrame:
    """Materialize a table and immediately delete its upstream shuffle files."""
    checkpointed = materialize(table)
    table._jdf.queryExecution().executedPlan().execute().cleanShuffleDependencies(True)
    return checkpointed


def free_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark's ContextCleaner frees shuffles, since completed writes leave no handle to them."""
    spark._jvm.System.gc()


class Scratch:
    """Context manager that tracks intermediate tables and deletes them on ``clear`` or on exit.

    By default, Spark keeps shuffle files and checkpoints until the driver runs garbage collection,
    so they accumulate in iterative jobs. Only directories created by this class are ever deleted.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._own_folders = []
        self._parts = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.clear()
        free_shuffles(self._spark)

    def materialize(self, table: DataFrame) -> DataFrame:
        """Materialize a table and free its shuffle files. The result is readable only until ``clear``."""
        checkpointed = materialize_and_free_shuffles(table)
        self._own_folders.append(
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        return checkpointed

    def materialize_and_measure(
        self, table: DataFrame, aggregate: Column
    ) -> tuple[DataFrame, object]:
        """Like ``materialize``, but also return ``aggregate`` as an observed metric, without an extra job."""
        observed = table.observe("measure", aggregate)
        checkpointed = self.materialize(observed)
        # An Observation would block on a listener event, which a busy application may drop.
        return checkpointed, observed._jdf.queryExecution().observedMetrics().apply(
            "measure"
        ).get(0)

    def stage(self, table: DataFrame) -> DataFrame:
        """Stage a table as zstd-compressed Parquet. The result is readable only until ``clear``."""
        staging_dir = new_scratch_path(self._spark, "stage")
        self._own_folders.append(staging_dir)
        return store(table, staging_dir, compression="zstd")

    def stage_from(self, build_fn: Callable[["Scratch"], DataFrame]) -> DataFrame:
        """Call ``build_fn`` with a temporary ``Scratch``, stage the result and delete its intermediate tables."""
        with Scratch(self._spark) as scratch:
            return self.stage(build_fn(scratch))

    def part(self, name: str) -> "Scratch":
        """Get or create a named child scope, which is cleared with its parent but can also be cleared earlier."""
        return self._parts.setdefault(name, Scratch(self._spark))

    def hand_over(self, target: "Scratch") -> None:
        """Transfer ownership of all tables, including those in child scopes, to ``target``."""
        for name, child in self._parts.items():
            child.hand_over(target.part(name))
        while self._own_folders:
            target._own_folders.append(self._own_folders.pop())

    def clear(self) -> None:
        """Delete all tracked tables, including those in child scopes."""
        for child in self._parts.values():
            child.clear()
        while self._own_folders:
            fs, hadoop_path = locate(self._spark, self._own_folders.pop())
            fs.delete(hadoop_path, True)


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path on any Hadoop-compatible storage."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def validate_overwrite_path(
    spark: SparkSession, path: str, output_glob: str = "{part-*,_*}"
) -> str:
    """Return ``path`` if it is safe to overwrite; raise if it contains anything other than previous output."""
    fs, hadoop_path = locate(spark, path)
    if fs.exists(hadoop_path):
        output_files = fs.globStatus(hadoop_path.suffix(f"/{output_glob}")) or []
        if len(fs.listStatus(hadoop_path)) > len(output_files):
            raise FileExistsError(
                f"{path} holds files that are not an earlier output, so it is not replaced."
            )
    return path


def store(table: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    table.write.options(**options).parquet(
        validate_overwrite_path(table.sparkSession, path), mode="overwrite"
    )
    return table.sparkSession.read.schema(table.schema).parquet(path)


def stage(table: DataFrame) -> DataFrame:
    """Materialize a table as Parquet, giving downstream steps column pruning and accurate size statistics."""
    return store(table, new_scratch_path(table.sparkSession, "stage"))


def collect_to_local_table(summary: DataFrame) -> DataFrame:
    """Collect a fixed-size summary, such as one row per match pattern, into a local relation to compute it once."""
    return create_local_table(summary.sparkSession, summary.collect(), summary.schema)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of known size that can be read without a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
