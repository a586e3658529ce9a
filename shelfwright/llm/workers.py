"""Setup required before running operators on Python workers."""

import io
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from shelfwright.sinks.filesystem import create_file, get_fs_and_path, scratch_folder

# Each batch is copied off-heap several times in transit to Python, so Spark's 64 MB default is too large.
_ARROW_BATCH_LIMIT_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
_PACKAGE_DIR = Path(__file__).parent.parent


def prepare_workers() -> None:
    """Distribute the package to executors once, and limit the Arrow batch size unless already configured."""
    spark = SparkSession.active()
    if spark.conf.get(_ARROW_BATCH_LIMIT_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_LIMIT_CONF)
    _distribute_package(spark.sparkContext)


@lru_cache(maxsize=1)
def _distribute_package(context: SparkContext) -> None:
    # A package imported from an archive was already distributed via `--py-files`.
    if not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for file in _PACKAGE_DIR.rglob("*.py"):
            archive.write(file, file.relative_to(_PACKAGE_DIR.parent))
    spark = SparkSession.active()
    zip_path = f"{scratch_folder(spark, 'library')}.zip"
    create_file(spark, zip_path, buffer.getvalue())
    fs, path = get_fs_and_path(spark, zip_path)
    fs.deleteOnExit(path)
    context.addPyFile(fs.makeQualified(path).toUri().toString())
