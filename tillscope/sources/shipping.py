"""Distribute this library to executors so that a session's Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from tillscope.sources.scratch import get_application_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_applications: set[str] = set()
_ship_lock = Lock()


def _build_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in (*_PACKAGE_DIR.rglob("*.py"), *_PACKAGE_DIR.rglob("*.txt")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Ship the package's sources and text resources to the executors, once per application.

    This is a no-op when running from an archive, which spark-submit has already distributed.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId not in _shipped_applications and _PACKAGE_DIR.is_dir():
            folder = get_application_folder(spark)
            archive_name = f"{_PACKAGE_DIR.name}-sources.zip"
            folder.create(archive_name, _build_archive())
            sc.addPyFile(f"{folder.path}/{archive_name}")
            _shipped_applications.add(sc.applicationId)
