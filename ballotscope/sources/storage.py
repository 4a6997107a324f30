"""Where jobs keep their published reports, stored state and checkpoints.

Everything lives on the storage the cluster shares: the folder named by
``spark.ballotscope.reportDir`` or, when that is unset, a ``ballotscope``
folder under the session's warehouse directory. Lineage is cut with
reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``; only when none is configured does a job set one,
beside its report folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

REPORT_DIR_CONF = "spark.ballotscope.reportDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def report_root(spark: SparkSession) -> str:
    """Root folder of published reports and stored job state."""
    root = spark.conf.get(REPORT_DIR_CONF, None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ballotscope"
    return root.rstrip("/")


def dataset_folder(spark: SparkSession, data_dir: str | None, *parts: str) -> str:
    """A folder for outputs derived from one input folder, kept apart from other inputs."""
    source = (data_dir or "catalog").rstrip("/")
    tag = source.rsplit("/", 1)[-1] or "data"
    digest = hashlib.sha1(source.encode()).hexdigest()[:8]
    return "/".join([report_root(spark), f"{tag}-{digest}", *parts])


def folder_name(text: str) -> str:
    """A name from the data as a folder name of its own, readable and safe in any store."""
    plain = "".join(c if c.isascii() and c.isalnum() else "-" for c in text)
    return f"{plain[:40]}-{hashlib.sha1(text.encode()).hexdigest()[:8]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; when unset, one beside the reports, never among them."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not current:
        current = f"{report_root(spark)}-checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current


def snapshot(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Every report derived from the result then sees one reading of the inputs,
    and a lost executor re-reads the checkpoint instead of recomputing it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def stored_for_run(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written once beside the checkpoints and deleted when the block ends.

    For rows about single people, which must not outlive the run.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/run-{uuid.uuid4()}"
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        remove_own_folder(spark, path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run wrote itself (never one named by an argument or the data)."""
    hadoop_path, fs = _fs(spark, path)
    fs.delete(hadoop_path, True)


def swap_folders(spark: SparkSession, new: str, current: str) -> None:
    """Let the folders ``new`` and ``current`` change places; ``current`` may be absent.

    A failed step is undone, so ``current`` is never lost.
    """
    (source, fs), (target, _) = _fs(spark, new), _fs(spark, current)
    aside = target.suffix(f".aside-{uuid.uuid4()}")
    replaces = fs.exists(target)
    if replaces and not fs.rename(target, aside):
        raise OSError(f"cannot move {current} aside")
    try:
        moved = fs.rename(source, target)
    except Exception:
        moved = False
    if not moved:
        if replaces:
            fs.rename(aside, target)
        raise OSError(f"cannot move {new} to {current}")
    if replaces:
        fs.rename(aside, source)


def unfinished_folder(parent: str) -> str:
    """A new name under ``parent`` for a folder that gets its lasting name from ``take_name``.

    Spark's readers pass over names with a leading underscore. They don't see
    the folder even while it lies inside another one whose name it tried to take.
    """
    return f"{parent}/_{uuid.uuid4()}"


def take_name(spark: SparkSession, new: str, current: str) -> bool:
    """Give the finished folder ``new`` the name ``current``, unless another run was first; whether it was given.

    ``new`` is named by ``unfinished_folder``. ``current`` appears whole, and once
    there it is never replaced, so others can read it meanwhile. What a stopped
    run left under the name is moved aside.
    """
    (source, fs), (target, _) = _fs(spark, new), _fs(spark, current)
    # In this order, since another run's folder may appear between the two questions.
    if fs.exists(target):
        if fs.exists(target.suffix("/_SUCCESS")):
            return False
        fs.rename(target, source.suffix(".aside"))
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"cannot move {new} to {current}")
    # A folder whose new name was taken in this moment lands inside the other one.
    inside = target.suffix(f"/{source.getName()}")
    if fs.exists(inside):
        fs.rename(inside, source)
        return False
    return True


def add_subfolder(df: DataFrame, root: str, name: str, known: list[str]) -> list[str]:
    """Store ``df`` as the subfolder ``name`` of ``root`` and return the subfolders that are there then.

    ``df`` was made from the subfolders ``known``. If another run has added one
    since, ``df`` is out of date and is dropped.
    """
    spark = df.sparkSession
    staged = unfinished_folder(f"{root}-unfinished")
    df.write.parquet(staged)
    if committed_subfolders(spark, root) != known or not take_name(spark, staged, f"{root}/{name}"):
        remove_own_folder(spark, staged)
    return committed_subfolders(spark, root)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the subfolders of ``path`` whose Spark write committed (they hold ``_SUCCESS``)."""
    root, fs = _fs(spark, path)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        if status.isDirectory() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            names.append(status.getPath().getName())
    return sorted(names)
