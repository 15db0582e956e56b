"""Let a job rerun into the same folder without modifying the output of earlier runs.

Each attempt writes to its own numbered subfolder and finishes by creating a marker file there. The
current result is the highest-numbered subfolder with that marker, so failed or partial attempts
are never visible, and rows from different runs never mix.
"""

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tillbook.storage import files
from tillbook.storage.journal import Journal

_ATTEMPT_PREFIX = "attempt-"


def begin_attempt(spark: SparkSession, folder: str) -> tuple[int, str]:
    """Reserve the next attempt number under `folder`, and return it with its output subfolder."""
    entry = {"started_at": datetime.now(timezone.utc).isoformat()}
    number = Journal(spark, files.join(folder, "attempts")).add(entry)
    return number, attempt_folder(folder, number)


def attempt_folder(folder: str, number: int) -> str:
    return files.join(folder, f"{_ATTEMPT_PREFIX}{number:06d}")


def find_last_finished_attempt(
    spark: SparkSession, folder: str, marker: str
) -> str | None:
    """Return the latest attempt subfolder containing `marker`, or None if no attempt finished."""
    for name in reversed(files.children(spark, folder)):
        if name.startswith(_ATTEMPT_PREFIX) and files.exists(
            spark, files.join(folder, name, marker)
        ):
            return files.join(folder, name)
    return None
