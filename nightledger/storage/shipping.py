"""Makes this package importable in Python tasks, on clusters where it is not installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from nightledger.storage.files import Folder
from nightledger.storage.scratch import new_scratch_location

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-sources.zip"
_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and distribute them to the executors, once per application."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                relative_path = source_path.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(relative_path, source_path.read_bytes())
        folder = Folder(spark, new_scratch_location(spark, "code"))
        folder.publish(_ARCHIVE_NAME, zip_buffer.getvalue())
        sc.addPyFile(f"{folder.location}/{_ARCHIVE_NAME}")
        _shipped_app_ids.add(sc.applicationId)
