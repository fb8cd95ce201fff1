"""File and directory helpers for any file system that Spark supports.

This is the only module that deletes files, and ``discard`` only deletes directories created by this process.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Object stores that implement a directory rename as a file-by-file copy.
_NON_ATOMIC_RENAME_SCHEMES = {
    "s3",
    "s3a",
    "s3n",
    "gs",
    "wasb",
    "wasbs",
    "oss",
    "cos",
    "cosn",
    "obs",
    "swift",
}

_created_paths: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_atomic_renames(spark: SparkSession, path: str) -> None:
    """Reject storage where ``publish`` and ``claim`` could expose partial output or let two writers both commit."""
    scheme = urlsplit(path).scheme or urlsplit(qualify_path(spark, path)).scheme
    if scheme in _NON_ATOMIC_RENAME_SCHEMES:
        raise ValueError(
            f"{path} can't hold a table: {scheme} storage doesn't rename folders atomically"
        )


def open_in_task(qualified_path: str) -> tuple[FileSystem, str]:
    """Return a PyArrow file system and path for Python code on executors, which can't access Spark's Hadoop API."""
    return FileSystem.from_uri(quote(qualified_path, safe=":/@"))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small control file as text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small control file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        _created_paths.add(path)


def make_unique_path(parent: str, prefix: str) -> str:
    """Generate a unique path for a new directory under ``parent`` and register it as owned by this process."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    _created_paths.add(path)
    return path


@contextmanager
def writing(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a path from ``make_unique_path`` and clean up any partial output if the block raises."""
    path = make_unique_path(parent, prefix)
    try:
        yield path
    except Exception:
        discard(spark, path)
        raise


def publish(spark: SparkSession, staging_dir: str, target_dir: str) -> None:
    """Atomically rename a staging directory to its target, or discard it if the target already exists."""
    fs, source_path = _get_fs_and_path(spark, staging_dir)
    _, target_path = _get_fs_and_path(spark, target_dir)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        if not fs.exists(target_path):
            raise OSError(f"could not rename {staging_dir} to {target_dir}")
        discard(spark, staging_dir)
    elif staging_dir in _created_paths:
        _created_paths.add(target_dir)
    _created_paths.discard(staging_dir)


def claim(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small control file and its directory, and return whether its content now equals ``text``.

    A file rename may overwrite its target, but a directory rename never replaces another directory's files. The
    file is therefore staged inside a directory, so exactly one of several processes claiming the same path succeeds.
    """
    parent, dir_name, file_name = path.rsplit("/", 2)
    staging_dir = make_unique_path(parent, "_claim")
    write_text(spark, f"{staging_dir}/{file_name}", text)
    publish(spark, staging_dir, f"{parent}/{dir_name}")
    return read_text(spark, path) == text


def discard(spark: SparkSession, path: str, *, at_exit: bool = False) -> bool:
    """Delete a directory created by this process and return whether it succeeded. Other paths are left untouched."""
    if path not in _created_paths:
        return False
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _created_paths.discard(path)
    return fs.deleteOnExit(hadoop_path) if at_exit else fs.delete(hadoop_path, True)
