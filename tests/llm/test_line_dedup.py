"""Test line deduplication against a brute-force reference, and the line index lifecycle."""

from collections import defaultdict

import pyarrow.dataset as ds
import pytest

from casework.llm.line_dedup import LineIndex, BoilerplateRule, dedup_lines, hash_lines
from tests.compare import sorted_rows
from tests.llm.made_up import TEXTS_DDL, make_prose, table
from tests.plans import executed_plans

FOOTER = "This footer stands at the end of many pages."


def brute_force_line_dedup(
    texts: dict[int, str | None], rule: BoilerplateRule
) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < rule.min_length
            or len(doc_ids) < rule.min_documents
            or doc_id == max(doc_ids)
        )

    deduped = {
        doc_id: [line for line in lines if should_keep(doc_id, line)]
        for doc_id, lines in lines_by_doc.items()
    }
    return [
        (
            doc_id,
            texts[doc_id] and "\n".join(deduped[doc_id]),
            len(lines),
            len(lines) - len(deduped[doc_id]),
        )
        for doc_id, lines in lines_by_doc.items()
    ]


def test_drops_lines_at_exact_length_and_document_count_thresholds(spark):
    at_min_length = "\U0001f3da" * 40
    below_min_length = "é" * 39
    rare = "r" * 50
    texts = dict(
        enumerate(
            [
                *(
                    None,
                    "",
                    "\n",
                    FOOTER,
                    f"\t{FOOTER.upper()}\r\n\n{FOOTER}\n",
                    f"\u00a0{FOOTER}",
                ),
                *(
                    f"{at_min_length}\n {below_min_length}  \n{make_prose(n, 30)}"
                    for n in range(5)
                ),
                *[f"{rare}\n{rare}\n{'É' * 40}"] * 4,
                "é" * 40,
                "\n".join(
                    f"{line}\n{FOOTER}"
                    for line in make_prose("long", 300_000).split("\n")
                ),
                *(f"{make_prose(n, 40)}\n{FOOTER}" for n in range(10, 40)),
                f"{FOOTER}\nlast\n{FOOTER}",
            ]
        )
    )
    docs = table(spark, TEXTS_DDL, [*texts.items(), (11, texts[11]), (None, rare)])
    assert sorted_rows(dedup_lines(docs).drop("original")) == brute_force_line_dedup(
        texts, BoilerplateRule()
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(table(spark, TEXTS_DDL, []), batches=3).collect() == []


def test_runs_are_sorted_compacted_and_joined_without_a_shuffle(spark, output_dir):
    rule = BoilerplateRule(min_length=1, min_documents=2)

    def make_batch(batch_id: int):
        return table(
            spark,
            TEXTS_DDL,
            [(-2 * batch_id - n, f"shared\nown {batch_id} {n}") for n in (0, 1)],
        )

    def open_index() -> LineIndex:
        return LineIndex(spark, output_dir, rule, fan_out=2, buckets=2)

    levels = []
    for batch_id in range(4):
        open_index().add(f"day {batch_id}", hash_lines(make_batch(batch_id), rule))
        levels.append([run.level for run in open_index().runs.live()])
    assert levels == [[0], [1], [1, 0], [2]]

    for _ in range(2):
        with executed_plans(spark) as plans:
            cleaned = sorted_rows(
                open_index().ingest("day 4", make_batch(4)).select("text")
            )
        assert cleaned == [("own 4 0",), ("own 4 1",)]
        assert any("Bucketed: true" in plan for plan in plans)

    # The shared line reached the threshold in the first batch, so later batches did not re-index it.
    compacted, latest = (ds.dataset(run.path) for run in open_index().runs.live())
    assert sorted(compacted.to_table()["documents"].to_pylist()) == [1] * 8 + [2]
    assert latest.count_rows() == 2
    for fragment in compacted.get_fragments():
        keys = fragment.to_table()["key"].to_pylist()
        assert keys == sorted(keys)


def test_index_rejects_mismatched_rule(spark, output_dir):
    for _ in range(2):
        LineIndex(spark, output_dir, BoilerplateRule(min_documents=5))
    with pytest.raises(ValueError, match="min_documents=5"):
        LineIndex(spark, output_dir, BoilerplateRule(min_documents=10))
