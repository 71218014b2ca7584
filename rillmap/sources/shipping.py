"""Distribution of this library to the executors, for the few jobs that run its Python code there."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from rillmap.sources.files import write_bytes
from rillmap.sources.scratch import scratch_folder

_ARCHIVE_NAME = "rillmap_sources.zip"


def distribute_library(spark: SparkSession) -> None:
    """Zip the library to shared storage and add it to the executors' Python path, once per application."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    archive_path = f"{scratch_folder(spark, 'sources')}/{_ARCHIVE_NAME}"
    write_bytes(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
