"""Test MinHash near-duplicate detection against a brute-force pairwise comparison."""

import itertools
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from casework.llm.grouped_links import find_spanning_edges
from casework.llm.minhash import MinHash, find_near_duplicates, build_shingle_sets
from tests.compare import sorted_rows
from tests.llm.made_up import (
    TEXTS_DDL,
    reference_components,
    replace_words,
    make_prose,
    table,
    words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[n : n + width])
        for n in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    }


def brute_force_minhash_dedup(
    texts: dict[int, str | None], minhash: MinHash
) -> list[tuple]:
    sets = {n: shingles(text, minhash.shingle_words) for n, text in texts.items()}
    threshold = Fraction(str(minhash.threshold))
    edges = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    component_ids = reference_components(list(sets), edges)
    return sorted(
        (n, len(sets[n]), component_ids[n], component_ids[n] == n) for n in sets
    )


def test_matches_brute_force_on_edge_cases_ties_and_chains(spark):
    tokens = [f"w{n}" for n in range(200)]
    long_text = make_prose("long", 150_000)
    texts = dict(
        enumerate(
            [
                *(
                    None,
                    "",
                    " \t\n",
                    None,
                    "one",
                    "ONE ",
                    "one two",
                    "one\x0btwo",
                    "Ünï",
                    "ünï",
                ),
                # A Jaccard similarity of 17/20 equals the threshold; 16/19 is just below it.
                *(
                    " ".join(tokens[:19]),
                    " ".join(tokens[:22]),
                    " ".join(tokens[30:48]),
                ),
                " ".join(tokens[30:51]),
                *(" ".join(tokens[60 + 4 * n : 130 + 4 * n]) for n in range(12)),
                *(
                    long_text,
                    replace_words(long_text, 1, 100),
                    make_prose(1),
                    make_prose(1),
                    make_prose(2),
                ),
            ],
            -3,
        )
    )
    minhash = MinHash(shingle_words=3, threshold=0.85)
    rows = [*texts.items(), (1, "one"), (1, None), (None, make_prose(1))]
    assert sorted_rows(
        find_near_duplicates(table(spark, TEXTS_DDL, rows), minhash)
    ) == brute_force_minhash_dedup(texts, minhash)


def test_group_spanning_many_tiles_preserves_connectivity(spark):
    """Most documents form one component, while outliers match only in isolated pairs."""
    base = make_prose("base", 200)
    outliers = [replace_words(base, f"s{n}", 6) for n in range(15)]
    near_duplicates = [replace_words(base, n, 1 + n % 4) for n in range(120)]
    texts = dict(
        enumerate(
            [
                *outliers,
                *near_duplicates,
                *(replace_words(s, "again", 1) for s in outliers),
                base,
            ]
        )
    )
    expected = brute_force_minhash_dedup(texts, MinHash())
    assert 5 < sum(is_canonical for *_, is_canonical in expected) < 30
    docs = table(spark, TEXTS_DDL, list(texts.items()))
    assert sorted_rows(find_near_duplicates(docs, tile_docs=6)) == expected


def test_comparisons_and_edges_scale_linearly_for_skewed_group(spark):
    group_size, capacity = 6_000, 100
    nodes = spark.range(group_size).toDF("node")
    comparisons = spark.sparkContext.accumulator(0)

    def match_all(row, candidates):
        comparisons.add(len(candidates))
        return np.ones(len(candidates), bool)

    members = nodes.withColumns({"group": lit(7), "load": lit(1)})
    edges = sorted_rows(
        find_spanning_edges(members, nodes, lambda _: match_all, capacity)
    )
    assert set(reference_components(list(range(group_size)), edges).values()) == {0}
    assert max(len(edges), comparisons.value) < 1.5 * group_size


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, TEXTS_DDL, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_correct_for_hash_collisions(bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    errors = []
    for trial, overlap in itertools.product(range(20), (0, 150, 280)):
        tokens = [f"{word}{n}" for n, word in enumerate(words(trial, 600))]
        texts = pa.array(
            [" ".join(tokens[:300]), " ".join(tokens[300 - overlap : 600 - overlap])]
        )
        signatures = minhash.signatures(minhash.minima(*build_shingle_sets(texts, 1)))
        assert signatures[0].nbytes < bits * (minhash.size + 64) / 8
        errors.append(
            minhash.estimate(signatures[0], signatures[1:])[0]
            - overlap / (600 - overlap)
        )
    assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.2
