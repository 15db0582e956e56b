"""Tests that Python workers release memory after each task, so it does not build up over stages."""

import re
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from tillbook.llm import worker_memory
from tillbook.llm.queries import load_table
from tillbook.storage.workspace import materialize


def get_rss_megabytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def test_releases_memory_from_fragmented_heap():
    retained_blocks, peak_rss_mb = [], []

    @worker_memory.releasing
    def task(batches):
        blocks = [b"x" * 32_768 for _ in range(3_000)]
        retained_blocks.extend(blocks[::-100])
        peak_rss_mb.append(get_rss_megabytes())
        yield from batches

    batches = [pa.array([1]), pa.array([2])]
    assert list(task(iter(batches))) == batches
    assert get_rss_megabytes() < peak_rss_mb[0] - 60


@pytest.mark.parametrize(
    "name", ["language_id", "line_dedup", "jaccard_join", "packing"]
)
def test_python_stages_release_worker_memory(spark, sample_dir, monkeypatch, name):
    release_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(worker_memory, "release_memory", lambda: release_count.add(1))
    docs_df = load_table(spark, sample_dir, "documents")

    materialize(dict(corpus_pipeline.STAGES)[name](spark, docs_df, sample_dir))

    assert release_count.value > 0
