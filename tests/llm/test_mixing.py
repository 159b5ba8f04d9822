"""Test curriculum mixing against hand-computed targets and weight schedule integrals."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from casework.llm.mixing import sort_for_training, plan_mix, word_count
from tests.compare import sorted_rows
from tests.llm.made_up import TEXTS_DDL, table
from tests.plans import executed_plans

DOC_SIZES_DDL = "doc_id long, source string, size long"
SCHEDULES_DDL = "source string, weights array<double>"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {
        "tiny": [10],
        "small": [40, 40],
        None: [7] * 130,
        "": [0, None],
        "unlisted": [0],
    }
    documents = [
        (source, size) for source, doc_sizes in sizes.items() for size in doc_sizes
    ]
    rows = [(n, *document) for n, document in enumerate(documents)]
    schedules = [
        ("tiny", [2.0]),
        ("small", [2.0, float("nan")]),
        (None, [None, 2.0]),
        ("", [5.0]),
    ]
    with executed_plans(spark) as plans:
        mix = plan_mix(
            table(spark, DOC_SIZES_DDL, [*rows, rows[0], (None, "tiny", 99)]),
            table(spark, SCHEDULES_DDL, schedules * 2),
        )
        planned_docs = sorted_rows(mix.documents)
        draws = sorted_rows(mix.draws)
    assert not any(
        op in plan for plan in plans for op in ("Python", "Pandas", "MapInArrow")
    )

    # Of 1,000 words, "tiny" is allocated 500 (capped at 30), then "small" 485 (capped at 240).
    targets = {"tiny": 30, "small": 240, None: 730, "": 0, "unlisted": 0}
    totals = {
        source: sum(filter(None, doc_sizes)) for source, doc_sizes in sizes.items()
    }
    assert planned_docs == [
        (n, size or 0, totals[s], targets[s]) for n, s, size in rows
    ]
    draw_counts = Counter(doc_id for doc_id, *_ in draws)
    assert [draw_counts.pop(doc_id) for doc_id in range(3)] == [3, 3, 3]
    assert list(draw_counts.values()) == [1] * 104


def test_positions_match_schedule_integrals(spark):
    schedules = {"rising": [0.0, 2.0], "falling": [2.0, 0.0], "late": [0.0, 0.0, 4.0]}
    integrals = {
        "rising": lambda t: t * t,
        "falling": lambda t: 2 * t - t * t,
        "late": lambda t: 4 * max(t - 0.5, 0) ** 2,
    }
    sources = ["rising"] * 4 + ["falling", "late"]
    docs = spark.range(6_000).select(
        col("id").alias("doc_id"),
        lit(sources)[col("id") % 6].alias("source"),
        lit(10).alias("size"),
    )
    weights = table(spark, SCHEDULES_DDL, list(schedules.items()))
    mix = plan_mix(docs, weights)
    draws = sorted_rows(mix.draws)
    for source, integral in integrals.items():
        positions = sorted(
            t for doc_id, _, _, t in draws if sources[doc_id % 6] == source
        )
        quantiles = [(n + 0.5) / 2_000 for n in range(2_000)]
        assert list(map(integral, positions)) == pytest.approx(quantiles)

    ordered_ids = [row.doc_id for row in sort_for_training(docs, mix.draws).collect()]
    assert ordered_ids == [
        doc_id for _, doc_id in sorted((t, n) for n, _, _, t in draws)
    ]
    assert sorted_rows(plan_mix(docs.repartition(5), weights).draws) == draws


def test_empty_input_returns_no_rows(spark):
    mix = plan_mix(table(spark, DOC_SIZES_DDL, []), table(spark, SCHEDULES_DDL, []))
    assert mix.documents.collect() == mix.draws.collect() == []


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [None, "", " a\x0bb\u00a0c\x1f d ", "w " * 300_000]
    counts = table(spark, TEXTS_DDL, list(enumerate(texts))).select(
        "doc_id", word_count("text")
    )
    assert sorted_rows(counts) == [(0, 0), (1, 0), (2, 3), (3, 300_000)]
