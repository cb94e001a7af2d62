"""Versioned outputs that each run fully replaces, such as exports and snapshots.

Each run adds a new numbered version to the output directory, and readers use the latest one.
Nothing is deleted, so a failed run or a mistyped path cannot destroy data.
"""

import re
from collections.abc import Callable

from pyspark.sql import SparkSession

from moodwire.sources import folders

_VERSION_DIR_PATTERN = re.compile(r"edition-(\d+)")


def replace(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Publish the directory populated by ``write`` as the next version and return its path."""
    version_dir = version_path(path, latest_version(spark, path) + 1)
    if not folders.publish(spark, version_dir, write):
        raise FileExistsError(f"Another job is writing to {path}")
    return version_dir


def current_version_path(spark: SparkSession, path: str) -> str:
    """Return the latest version's directory, or ``path`` itself if it has no versions."""
    version = latest_version(spark, path)
    return version_path(path, version) if version else path


def latest_version(spark: SparkSession, path: str) -> int:
    """Return the latest version number, or 0 if there is none."""
    matches = map(_VERSION_DIR_PATTERN.fullmatch, folders.children(spark, path))
    return max((int(match[1]) for match in matches if match), default=0)


def version_path(path: str, version: int) -> str:
    """Return the directory for the given version."""
    return f"{path}/edition-{version:06d}"
