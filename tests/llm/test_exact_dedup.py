from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import length

from roadlens.llm import exact_dedup
from roadlens.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.llm.texts import EDGE_CASE_TEXTS, corpus, ascii_lower
from tests.support import as_tuples, get_parquet_mtimes

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def deliver(directory, name, rows):
    directory.mkdir(exist_ok=True)
    pq.write_table(
        pa.table(list(zip(*rows, strict=True)), SCHEMA), directory / f"{name}.parquet"
    )


def reference_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    return sorted(
        (n, max(ids), len(ids), n == max(ids)) for ids in groups.values() for n in ids
    )


def verdicts(index):
    return as_tuples(index.verdicts().select("doc_id", "keep_id", "group_size", "kept"))


def test_recovers_state_after_crash_without_reprocessing_files(
    cluster, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in box"
    state_dir = tmp_path / "state"
    first_batch = [
        *enumerate(EDGE_CASE_TEXTS),
        (500, "Late"),
        *((n, "hot") for n in range(100, 200)),
    ]
    second_batch = [
        *enumerate(EDGE_CASE_TEXTS, start=50),
        (60, "ONE"),
        (61, "lATE"),
        (62, "one "),
    ]
    deliver(input_dir, "early", first_batch)
    assert verdicts(
        DigestIndex(cluster, input_dir, state_dir).update()
    ) == reference_dedup(first_batch)
    initial_mtimes = get_parquet_mtimes(state_dir / "sightings")
    assert list((state_dir / "state").rglob("*.sst"))

    def run_then_crash(writer, run=exact_dedup.catch_up):
        run(writer)
        raise OSError("made-up power cut")

    deliver(input_dir, "late", second_batch)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(exact_dedup, "catch_up", run_then_crash)
        DigestIndex(cluster, input_dir, state_dir).update()
    assert verdicts(
        DigestIndex(cluster, input_dir, state_dir).update()
    ) == reference_dedup(first_batch + second_batch)
    assert initial_mtimes.items() < get_parquet_mtimes(state_dir / "sightings").items()


def test_resolves_hash_collisions_by_comparing_bytes(spark, tmp_path):
    rows = list(enumerate(["aa", "bb", "AA", "cc", "bB", "dd", "DD", "e", None, ""]))
    deliver(tmp_path / "inbox", "all", rows)
    length_index = DigestIndex(
        spark, tmp_path / "inbox", digest=lambda t: length(t).cast("string")
    )
    assert verdicts(length_index.update()) == reference_dedup(rows)


def test_raises_when_matched_document_is_missing_from_corpus(spark, tmp_path):
    deliver(tmp_path / "inbox", "all", [(1, "a"), (2, "a")])
    index = DigestIndex(spark, tmp_path / "inbox").update()
    deliver(tmp_path / "inbox", "all", [(1, "a")])
    with pytest.raises(PySparkException, match="no longer in the corpus"):
        index.verdicts()


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [(1, "a"), (2, "A"), (2, "A"), (None, "a"), (None, "b"), (3, ""), (4, None)]
    docs = corpus(spark, rows)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row[:3] for row in as_tuples(deduped_df)] == [
        (None, "b", "extra"),
        (2, "A", "extra"),
        (4, None, "extra"),
    ]
    assert drop_exact_duplicates(docs.limit(0)).isEmpty()
