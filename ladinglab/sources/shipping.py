"""Distribute files and this library to all executors, including those added later."""

import functools
import hashlib
import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from ladinglab.sources import files
from ladinglab.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute `content` as a file to each executor and return its name for `SparkFiles.get`."""
    sc = spark.sparkContext
    file_name = hashlib.sha256(content).hexdigest()[:32] + suffix
    if not any(path.endswith(file_name) for path in sc.listFiles):
        path = f"{new_scratch_path(spark, 'shipped')}/{file_name}"
        files.write_bytes(spark, path, content)
        add_file = sc.addPyFile if suffix == ".zip" else sc.addFile
        add_file(files.to_uri(spark, path))
    return file_name


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on executors, unless it is already a `--py-files` archive."""
    if _PACKAGE_DIR.is_dir():
        distribute_file(spark, _build_library_archive(), ".zip")


@functools.cache
def _build_library_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
