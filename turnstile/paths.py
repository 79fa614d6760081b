"""Storage paths of a pipeline root and the shared work folder.

Jobs that must store tables before they can answer (streams, reports,
compaction) write under a fresh folder inside the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``. Nothing here writes to machine-local
temporary storage unless Spark itself runs on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LAYERS = ("landing", "bronze", "silver", "rejects")


def join(*parts: str) -> str:
    base = parts[0].rstrip("/")
    return "/".join([base] + [p.strip("/") for p in parts[1:]])


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True for a folder on whatever storage ``path`` names."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def has_entries(spark: SparkSession, path: str, besides: str = "") -> bool:
    """True when ``path`` is a folder holding at least one file or folder ``besides`` the named one."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    return any(entry.getPath().getName() != besides for entry in fs.listStatus(p))


def entries(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in the folder ``path``."""
    fs, p = _fs_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Readers see the old or the new text, never an empty file."""
    fs, p = _fs_path(spark, path)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    draft = hadoop.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    how = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    how[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(draft), fs.makeQualified(p), how)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder. Only for folders that the caller made itself."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set and Spark runs in local mode is a local folder
    created and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder the executors can reach")
    root = tempfile.mkdtemp(prefix="turnstile-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_run_root(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job."""
    return join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


class PipelineRoot:
    """Layout ``<root>/<layer>/<domain>[/<table>]`` and one checkpoint per query."""

    def __init__(self, root: str, domain_name: str):
        self.root = root
        self.domain = domain_name

    def layer(self, layer: str) -> str:
        return join(self.root, layer, self.domain)

    def gold(self) -> str:
        """Home of the releases that hold all gold tables of the domain."""
        return join(self.root, "gold", self.domain)

    def gold_parts(self, batch_id: int) -> str:
        return join(self.root, "gold_parts", self.domain, f"batch_id={batch_id}")

    def checkpoint(self, query: str) -> str:
        return join(self.root, "checkpoints", query, self.domain)
