"""Distribute this package to the executors so that their Python workers can import it."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import DataFrame

from shelftrace.sources.locations import OwnedFolder
from shelftrace.sources.scratch import shared_folder

_PACKAGE = Path(__file__).parents[1]
_shipped_contexts = WeakSet()


def ship_package_to_executors(df: DataFrame) -> DataFrame:
    """Ship the package's source files to the executors once per SparkContext, and return ``df`` unchanged.

    This is a no-op when the package runs from an archive, since ``--py-files`` has already distributed it.
    """
    sc = df.sparkSession.sparkContext
    if sc not in _shipped_contexts and _PACKAGE.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for source_file in sorted(_PACKAGE.rglob("*.py")):
                zip_file.writestr(
                    source_file.relative_to(_PACKAGE.parent).as_posix(),
                    source_file.read_bytes(),
                )
        archive_dir = OwnedFolder(
            shared_folder(df.sparkSession), _PACKAGE.name
        ).location
        archive = archive_dir / f"{archive_dir.name}.zip"
        archive.write_bytes(buffer.getvalue())
        sc.addPyFile(archive.uri())
        _shipped_contexts.add(sc)
    return df
