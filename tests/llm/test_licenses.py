"""Test license scanning against a brute-force search and a reference edit distance."""

import random
import re

import pytest

from casework.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NAMES,
    LICENSE_NOTICES,
    Template,
)
from casework.llm.licenses import WORD_PATTERN, align_words, scan_licenses
from tests.llm.made_up import TEXTS_DDL, make_prose, table


def words_of(text: str | None) -> list[bytes]:
    return re.findall(WORD_PATTERN.encode(), (text or "").encode().lower())


def collect_scan_results(spark, rows, *scan_args) -> dict[int, tuple]:
    results = scan_licenses(table(spark, TEXTS_DDL, rows), *scan_args).collect()
    return {
        row.doc_id: (row.n_words, [tuple(span) for span in row.spans])
        for row in results
    }


def test_finds_all_phrase_occurrences(spark):
    texts = [
        *(
            None,
            "",
            "...",
            "cc",
            "CC BY",
            "cc by cc by cc cc by",
            "acc by",
            "cc_by-NC",
            "cc\u00a0by",
        ),
        "GNU Lesser General\nPublic  LICENSE; all rights reserved, all rights",
        "all rİghts reserved, general public licence, cc byé",
        f"{make_prose(1, 100_000)} All Rights Reserved. {make_prose(2, 50)} MIT license",
    ]
    phrases = (*BASE_PHRASES, *LICENSE_NAMES)
    expected = {}
    for doc_id, doc_words in enumerate(map(words_of, texts)):
        spans = [
            (start, start + len(phrase_words), phrase_index, phrase.label, 1.0)
            for phrase_index, phrase in enumerate(phrases)
            for phrase_words in [words_of(phrase.text)]
            for start, word in enumerate(doc_words)
            if word == phrase_words[0]
            and doc_words[start : start + len(phrase_words)] == phrase_words
        ]
        expected[doc_id] = len(doc_words), sorted(spans)
    assert (
        collect_scan_results(
            spark, [*enumerate(texts), (4, "CC BY"), (None, "cc by")], phrases
        )
        == expected
    )


def test_finds_reworded_notices_across_adjacent_diagonals(spark):
    (notice,) = (template for template in LICENSE_NOTICES if template.label == "mit")
    words = [word.decode() for word in words_of(notice.text)]
    # After insertions and deletions, no single alignment diagonal has a majority of the votes.
    reworded = [
        *words[:6],
        "entirely",
        *words[6:13],
        "here",
        *words[13:18],
        *words[19:],
    ]
    reworded[-5] = "with"
    shuffled = [
        word for start in range(27, -1, -3) for word in words[start : start + 3]
    ]
    texts = [
        ["intro"] * 5 + reworded + ["outro"],
        words * 2,
        words[:15],
        shuffled,
        words[2:],
    ]
    results = collect_scan_results(
        spark, list(enumerate(map(" ".join, texts))), [notice]
    )
    size = len(words)
    assert [spans for _, (_, spans) in sorted(results.items())] == [
        [(5, 5 + len(reworded), 0, "mit", 1 - 4 / size)],
        [(0, size, 0, "mit", 1.0), (size, 2 * size, 0, "mit", 1.0)],
        [],
        [],
        [(0, size - 2, 0, "mit", 1 - 2 / size)],
    ]


def test_accepts_empty_input_and_rejects_empty_templates(spark):
    assert collect_scan_results(spark, []) == {}
    for templates in ([], [Template("blank", "--")]):
        with pytest.raises(ValueError, match="template"):
            collect_scan_results(spark, [], templates)


def edit_distance(source: list, target: list) -> int:
    row = list(range(len(target) + 1))
    for i, source_token in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_token in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_token != target_token),
                )
            )
    return row[-1]


def test_alignment_finds_span_with_minimum_edit_distance():
    rng = random.Random(1)
    for _ in range(200):
        pattern, words = (
            rng.choices([b"a", b"b", b"c"], k=rng.randint(n, 7)) for n in (1, 0)
        )
        spans = [words[a:b] for b in range(len(words) + 1) for a in range(b + 1)]
        edits, start, end = align_words(pattern, words)
        assert edits == edit_distance(pattern, words[start:end])
        assert edits == min(edit_distance(pattern, span) for span in spans)
