"""The run manifest, which records a run's inputs, settings and outputs."""

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Row

from tillbook.chain import Chain
from tillbook.facts.cube import FACT_NAMES, fact_table
from tillbook.storage import files

MANIFEST_FILE = "run_manifest.json"


def write_manifest(
    chain: Chain,
    folder: str,
    started_at: datetime,
    fingerprints: Sequence[Row],
    outputs: Sequence[str],
    cube_folder: str,
    **extra_fields: Any,
) -> None:
    """Write the manifest. It is written after all tables, so it acts as the completion marker.

    `outputs` are relative to `folder`. The `facts` key lists the active folders of each fact table.
    """
    fact_folders = {
        name: fact_table(chain.spark, cube_folder, name).live_folders()
        for name in FACT_NAMES
    }
    manifest = {
        "started_at": started_at.isoformat(timespec="seconds"),
        "settings": {
            "data_dir": chain.data_dir,
            "output_dir": folder,
            **chain.settings.to_mapping(),
        },
        "input_files": [row.asDict() for row in sorted(fingerprints)],
        **extra_fields,
        "outputs": sorted(outputs),
        "facts": fact_folders,
    }
    files.write_json(chain.spark, files.join(folder, MANIFEST_FILE), manifest)
