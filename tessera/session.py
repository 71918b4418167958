"""Session helpers: the shared work folder and fresh output locations."""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables that every executor can read.

    The cluster names it in ``spark.checkpoint.dir``. A local session without that
    setting gets a fresh temporary folder, which is registered as the checkpoint
    folder; a cluster session without it is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tessera-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` writes into the shared folder."""
    folder = shared_dir(spark)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not current.isDefined():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A location that does not exist yet, under the shared folder."""
    return f"{shared_dir(spark)}/tessera-output/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def checkpointed(df, eager: bool = True):
    """Reliable checkpoint in the shared folder: cuts lineage and survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none when it does not exist), sorted."""
    hadoop_path, fs = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isDirectory())


def child_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path`` (none when it does not exist), sorted."""
    hadoop_path, fs = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isFile())


def read_text(spark: SparkSession, path: str) -> str:
    """The whole of a small text file."""
    hadoop_path, fs = _file_system(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with all its text at once; False, and no change, if it exists already.

    The text is written beside it first. A local file is then linked and any other renamed without
    overwriting, of which only one of several writers can succeed.
    """
    target, fs = _file_system(spark, path)
    jvm = spark.sparkContext._jvm
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    local = fs.getScheme() == "file"
    try:
        if local:
            def file(p):
                return jvm.java.io.File(fs.makeQualified(p).toUri().getPath()).toPath()
            jvm.java.nio.file.Files.createLink(file(target), file(draft))
        else:
            none = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
            context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
                target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
            context.rename(fs.makeQualified(draft), fs.makeQualified(target), none)
        return True
    except Py4JJavaError as error:
        if "FileAlreadyExists" not in error.java_exception.getClass().getName():
            raise
        return False
    finally:
        if fs.exists(draft):
            fs.delete(draft, False)


def completed_attempt(spark: SparkSession, step: str) -> str | None:
    """The first attempt folder of ``step`` whose write finished (``_SUCCESS``), if any."""
    for name in child_folders(spark, step):
        if name.startswith("attempt-") and path_exists(spark, f"{step}/{name}/_SUCCESS"):
            return f"{step}/{name}"
    return None


def durable_write(df, step: str) -> str:
    """Write ``df`` once as Parquet under ``step``; returns the completed attempt's folder.

    Every attempt writes a new folder, so nothing is ever overwritten or
    deleted; an attempt that was cut short leaves a folder without
    ``_SUCCESS``, which readers ignore. When an attempt already finished, its
    folder is returned and nothing is written.
    """
    spark = df.sparkSession
    done = completed_attempt(spark, step)
    if done is not None:
        return done
    target = f"{step}/attempt-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)
    return target
