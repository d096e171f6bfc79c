"""Spark session setup, shared storage folders and package distribution to executors."""

from __future__ import annotations

import io
import logging
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import SparkSession

from afluente import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_shipped_sessions = weakref.WeakSet()
_setup_lock = threading.RLock()


def build_session(
    app_name: str = "afluente", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The default settings are tuned for these jobs but not required."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # Capturing the Python call site for every column expression slows down plan construction.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A load has far more distinct stages than the default codegen cache can hold.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors, as configured by ``spark.checkpoint.dir``.

    Falls back to a temporary folder in local mode only.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="afluente-")
        if checkpoint_dir is None:
            sc.setCheckpointDir(folder)
    return storage.qualify(folder)


def generate_unique_name() -> str:
    """Generate a unique, timestamp-prefixed name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder, for jobs with no explicit output folder."""
    folder = f"{get_shared_folder(spark)}/afluente/{purpose}_{generate_unique_name()}"
    logging.getLogger(__name__).info("writing %s to %s", purpose, folder)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary ``work_folder`` and delete it when the context exits."""
    folder = work_folder(spark, purpose)
    storage.create_folder(folder)
    try:
        yield folder
    finally:
        storage.remove_folder(folder)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _setup_lock:
        if sc in _shipped_sessions or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = f"{work_folder(spark, 'package')}.zip"
        with storage.create_file(zip_path) as stream:
            stream.write(zip_buffer.getvalue())
        # Unlike table paths, URIs passed to addPyFile are percent-decoded, so encode them first.
        sc.addPyFile(
            zip_path if zip_path.startswith("/") else quote(zip_path, safe=":/@")
        )
        _shipped_sessions.add(sc)
