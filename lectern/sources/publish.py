"""Writing outputs so that readers only ever see whole copies.

:func:`publish_version` suits outputs that are rebuilt or grow by whole parts. Rows are written
to a new folder of their own, and then one small file, the commit, names that folder. Readers
find versions through their commits only, so a write that stops at any point is never seen
and can simply be repeated. Nothing is renamed, removed or replaced, which also holds on object
stores, where a folder can only be copied file by file. Versions are numbered; the highest
is current and earlier ones stay readable.

:func:`write_once` suits single tables that any reader opens by their path: rows are written
beside the target and the finished folder is renamed to it. Use it where renames are one step.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Hidden from plain readers of the path, which would otherwise mix all versions.
VERSIONS = "_versions"
COMMITS = f"{VERSIONS}/commits"

Write = Callable[[DataFrameWriter, str], None]


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    files, target = _file_system(spark, path)
    return files.exists(target)


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark write."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def publish_version(df: DataFrame, path: str, write: Write | None = None) -> str:
    """Write ``df`` as the newest version under ``path`` and return that version's folder.

    ``write`` receives the writer and the folder (Parquet by default). Of two writers at the
    same moment one fails instead of replacing the other's version.
    """
    folder = _write_version(df, path, write)
    _commit(df.sparkSession, path, _next_number(df.sparkSession, path), folder, replace=False)
    return folder


def publish_numbered(df: DataFrame, path: str, number: int, write: Write | None = None) -> bool:
    """Write ``df`` as version ``number`` unless that version exists; True when rows were written.

    For outputs named after their input, such as a stream's batches, which one writer repeats
    until they are committed.
    """
    if number in versions(df.sparkSession, path):
        return False
    _commit(df.sparkSession, path, number, _write_version(df, path, write), replace=True)
    return True


def restore_version(spark: SparkSession, path: str, number: int) -> None:
    """Make an earlier version current again, as a new version with the same files."""
    _commit(spark, path, _next_number(spark, path), versions(spark, path)[number], replace=False)


def versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of every committed version under ``path``, by number."""
    if not path_exists(spark, _under(path, COMMITS)):
        return {}
    commits = (spark.read.text(_under(path, COMMITS), wholetext=True)
               .select("_metadata.file_name", "value").collect())
    # A commit that was cut off while being written lacks its line end.
    return {int(r["file_name"]): _under(path, f"{VERSIONS}/{r['value'].strip()}")
            for r in commits if r["value"].endswith("\n")}


def latest_version(spark: SparkSession, path: str) -> str:
    """The folder of the current version under ``path``; ``path`` itself when it has no versions."""
    found = versions(spark, path)
    return found[max(found)] if found else path


def write_once(df: DataFrame, path: str, write: Write | None = None) -> bool:
    """Write ``df`` to ``path`` unless a committed copy is already there.

    ``write`` is as for :func:`publish_version`. Returns True when rows were written.
    """
    if is_committed(df.sparkSession, path):
        return False
    parent, _, name = path.rstrip("/").rpartition("/")
    attempt = f"{parent}/_attempt-{uuid.uuid4().hex}-{name.replace('=', '-')}"
    _write(df, attempt, write)
    files, target = _file_system(df.sparkSession, path)
    if files.exists(target) or not files.rename(_file_system(df.sparkSession, attempt)[1], target):
        raise FileExistsError(f"{path} holds another output")
    return True


def _under(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}"


def _write(df: DataFrame, folder: str, write: Write | None) -> None:
    (write or (lambda writer, target: writer.parquet(target)))(df.write.mode("errorifexists"), folder)


def _write_version(df: DataFrame, path: str, write: Write | None) -> str:
    folder = _under(path, f"{VERSIONS}/rows-{uuid.uuid4().hex}")
    _write(df, folder, write)
    return folder


def _next_number(spark: SparkSession, path: str) -> int:
    files, commits = _file_system(spark, _under(path, COMMITS))
    names = [s.getPath().getName() for s in files.listStatus(commits)] if files.exists(commits) else []
    return max((int(n) for n in names if n.isdigit()), default=0) + 1


def _commit(spark: SparkSession, path: str, number: int, folder: str, replace: bool) -> None:
    files, target = _file_system(spark, _under(path, f"{COMMITS}/{number}"))
    if not replace and files.exists(target):
        raise FileExistsError(f"{path} has a version {number} already")
    out = files.create(target, replace)
    out.write(bytearray(f"{folder.rpartition('/')[2]}\n".encode()))
    out.close()
