"""Run logging for a report folder: human-readable messages and structured JSON Lines events.

Few file systems support appends, so the log is a folder that gets a new part file after each stage.
"""

import json
import logging
from datetime import datetime, timezone
from types import TracebackType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillbook.storage import files
from tillbook.validation.accounts import Accounts

LOG_FILE = "run.log.jsonl"
EVENT_SCHEMA = """
    timestamp timestamp, level string, message string, attempt int, stage string, position int,
    subject string, rows_in bigint, rows_out bigint, fixed bigint, rejected bigint, flagged bigint
"""

_logger = logging.getLogger("tillbook")


class RunLog:
    """The event log of one attempt. As a context manager, it logs any error and flushes on exit."""

    def __init__(self, spark: SparkSession, folder: str, attempt: int) -> None:
        self._spark = spark
        self._path = files.join(folder, LOG_FILE)
        self._attempt = attempt
        self._events: list[dict[str, Any]] = []
        self._written = 0

    def __enter__(self) -> "RunLog":
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if error is not None:
            self.note("run", f"The run stopped: {error}", level=logging.ERROR)
        self.flush()

    def flush(self) -> None:
        """Write any pending events to a new part file."""
        if lines := "".join(
            json.dumps(event) + "\n" for event in self._events[self._written :]
        ):
            part_file = f"part-{self._attempt:06d}-{self._written:04d}.jsonl"
            files.write_text(self._spark, files.join(self._path, part_file), lines)
            self._written = len(self._events)

    def note(
        self, stage: str, message: str, level: int = logging.INFO, **fields: Any
    ) -> None:
        """Log an event. `fields` become top-level keys."""
        _logger.log(level, message)
        metadata = {
            "timestamp": datetime.now(timezone.utc).isoformat(),
            "level": logging.getLevelName(level),
            "attempt": self._attempt,
        }
        self._events.append({**metadata, "message": message, "stage": stage, **fields})

    def count(
        self, stage: str, subject: str, rows_in: int, rows_out: int, **fields: Any
    ) -> None:
        """Log a step's input and output row counts, with a sequence number in `position`."""
        position = 1 + sum("position" in event for event in self._events)
        counts = {
            "position": position,
            "subject": subject,
            "rows_in": rows_in,
            "rows_out": rows_out,
        }
        self.note(
            stage,
            f"{stage} {subject}: {rows_in} rows in, {rows_out} out",
            **counts,
            **fields,
        )

    def count_validation(self, validation_counts: Accounts) -> None:
        """Log the row counts for each validation rule."""
        for rule in validation_counts.rules:
            outcome_counts = {
                "fixed": rule.fixed,
                "rejected": rule.rejected,
                "flagged": rule.flagged,
            }
            self.count(
                "validate", rule.rule_id, rule.rows_in, rule.rows_out, **outcome_counts
            )


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log events of all attempts in `folder`."""
    return spark.read.schema(EVENT_SCHEMA).json(
        files.literal_pattern(files.join(folder, LOG_FILE))
    )
