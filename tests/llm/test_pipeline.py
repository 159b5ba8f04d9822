"""Test each corpus pipeline stage on documents with injected data quality issues."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.made_up import (
    DOCUMENTS_DDL,
    replace_words,
    make_junk_text,
    make_prose,
    table,
)
from tests.test_recovery import losing_shuffles
from tests.test_scratch import list_shared_entries

FOOTER = "This footer stands at the end of many pages."
CLEAN_DOC_IDS = range(120)


def write_input(spark, data_dir: Path, docs: list[tuple], labels: list[tuple]) -> str:
    table(spark, DOCUMENTS_DDL, docs).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {
        n: make_prose(n, 90 + n) + (f"\n{FOOTER}" if n < 10 else "")
        for n in CLEAN_DOC_IDS
    }
    texts |= {n: make_junk_text(n) for n in range(200, 230)}
    texts |= {300: texts[50], 301: replace_words(texts[60], 1, 1), 302: None, 303: ""}
    docs = [
        (n, text, None, ["a", "a", "a", "b", None][n % 5]) for n, text in texts.items()
    ]
    labels = [(n, int(n in CLEAN_DOC_IDS)) for n in texts if n < 300]
    path = tmp_path_factory.mktemp("corpus")
    data_dir = write_input(
        spark, path, [*docs, docs[20], (None, make_prose("no id"))], labels
    )
    corpus_pipeline.run(spark, data_dir, f"{path}/output")
    return path


def read_stage_rows(run_dir: Path, stage_name: str) -> list[dict]:
    files = sorted(Path(run_dir, "output", stage_name).glob("*/*.parquet"))
    return [row for file in files for row in pq.read_table(file).to_pylist()]


def test_each_stage_consumes_previous_stage_output(folder):
    outputs = [read_stage_rows(folder, name) for name, _ in corpus_pipeline.STAGES]
    assert all(tuple(rows[0]) == corpus_pipeline.COLUMNS for rows in outputs[:-1])
    filtered, cleaned, deduped, mixed, _ = (
        Counter(row["doc_id"] for row in rows) for rows in outputs
    )
    assert filtered == Counter([*CLEAN_DOC_IDS, 20, 300, 301, None])
    assert cleaned == Counter([*CLEAN_DOC_IDS, 300, 301])
    assert [row["doc_id"] for row in outputs[1] if FOOTER in row["text"]] == [9]
    assert all(
        row["n_chars"] == len(row["text"]) for row in outputs[1] if row["doc_id"] < 9
    )
    assert deduped == Counter(CLEAN_DOC_IDS)

    word_counts = Counter()
    for row in outputs[3]:
        word_counts[row["source"]] += len(row["text"].split())
    ratios = [
        6 * word_counts[source] / word_counts.total() for source in ("a", "b", None)
    ]
    assert ratios == pytest.approx([1, 2, 3], abs=0.05)
    assert Counter(row["doc_id"] for row in outputs[4] if row["start"] == 0) == mixed


def test_rerun_skips_completed_stages(spark, folder):
    files = set(folder.rglob("*"))
    chunks = corpus_pipeline.run(spark, str(folder), f"{folder}/output")
    assert (
        chunks.count() == len(read_stage_rows(folder, "packing"))
        and set(folder.rglob("*")) == files
    )


def test_rerun_propagates_new_input_file_through_all_stages(
    spark, tmp_path, monkeypatch
):
    stages = [(name, lambda spark, docs, sf_dir: docs) for name in ("first", "second")]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    data_dir = write_input(spark, tmp_path, [(1, "old")], [])
    assert corpus_pipeline.run(spark, data_dir, f"{tmp_path}/output").count() == 1
    table(spark, DOCUMENTS_DDL, [(2, "new")]).write.parquet(
        f"{data_dir}/documents.parquet", "append"
    )
    assert corpus_pipeline.run(spark, data_dir, f"{tmp_path}/output").count() == 2


def test_stage_outputs_are_unchanged_after_shuffle_loss(spark, folder, tmp_path):
    with losing_shuffles(spark) as recomputed:
        corpus_pipeline.run(spark, str(folder), f"{tmp_path}/output")
    assert recomputed

    def count_rows(run_dir: Path, stage_name: str) -> Counter:
        return Counter(
            tuple(row.values()) for row in read_stage_rows(run_dir, stage_name)
        )

    def count_tokens_by_doc(run_dir: Path) -> Counter:
        chunks = read_stage_rows(run_dir, "packing")
        return Counter(
            chunk["doc_id"] for chunk in chunks for _ in range(chunk["length"])
        )

    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert count_rows(tmp_path, name) == count_rows(folder, name)
    assert count_tokens_by_doc(tmp_path) == count_tokens_by_doc(folder)


def test_each_stage_handles_edge_case_rows_in_isolation(spark, folder):
    long_text = make_prose("long", 100_000)
    rows = [
        (901, None),
        (902, ""),
        (903, long_text),
        (903, long_text),
        (904, long_text),
        (None, "no id"),
    ]
    docs = table(spark, DOCUMENTS_DDL, rows)
    expected = {
        "quality": [903, 903, 904, None],
        "line_dedup": [901, 902, 903, 904],
        "near_dedup": [901, 902, 903],
        "mixing": [903, 904],
        "packing": [doc_id for doc_id, _ in rows],
    }
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(folder))
        per_doc_df = result.filter("start = 0") if name == "packing" else result
        actual = [row.doc_id for row in per_doc_df.select("doc_id").collect()]
        assert Counter(actual) == Counter(expected[name])


def test_empty_input_returns_no_rows_and_cleans_up_scratch(spark, tmp_path):
    before = list_shared_entries(spark)
    assert (
        corpus_pipeline.run(spark, write_input(spark, tmp_path, [], [])).collect() == []
    )
    (remaining_dir,) = (
        path for path in list_shared_entries(spark) - before if path.is_dir()
    )
    assert remaining_dir.name.startswith("corpus-")
