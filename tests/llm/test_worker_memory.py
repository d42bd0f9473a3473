"""Check that each step releases its memory before the next one runs. All texts are synthetic."""

import resource
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from roadlens.llm import words
from roadlens.llm.exact_dedup import DigestIndex


def get_rss_mb() -> float:
    return (
        int(Path("/proc/self/statm").read_text().split()[1])
        * resource.getpagesize()
        / 2**20
    )


def test_task_returns_freed_memory_to_os():
    batch = pa.record_batch({"text": ["one two three"]})
    for sub_batch in words.split_batches([batch]):
        assert sub_batch == batch
        arrays = [np.ones(2**13) for _ in range(2000)]
        # Keep a few arrays alive so the allocator cannot trim the heap on its own.
        arrays = arrays[99::100]
        rss_during_task = get_rss_mb()
    assert get_rss_mb() < rss_during_task - 80


def test_update_closes_state_stores(spark, tmp_path):
    corpus_path = tmp_path / "corpus.parquet"
    index_dir = tmp_path / "index"
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": ["road", "ROAD", "lane"]}), corpus_path
    )
    locks_before = get_open_lock_files(spark)

    index = DigestIndex(spark, corpus_path, index_dir).update()

    assert get_open_lock_files(spark) <= locks_before
    id_pairs = index.verdicts().select("doc_id", "keep_id").collect()
    assert sorted(id_pairs) == [(1, 2), (2, 2), (3, 3)]


def get_open_lock_files(spark) -> set[Path]:
    """Return the JVM's open LOCK files. RocksDB holds one for as long as a store is open."""
    fd_paths = Path(f"/proc/{spark._jvm.ProcessHandle.current().pid()}/fd").iterdir()
    return {target for target in map(Path.resolve, fd_paths) if target.name == "LOCK"}
