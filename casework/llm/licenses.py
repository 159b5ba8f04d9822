"""License text detection using n-gram matching and diagonal voting.

Each document's word n-grams are hashed and joined to the template n-grams. Every match votes for a
diagonal: its document position minus its template position. An inserted or deleted word shifts
later votes to an adjacent diagonal, so nearby diagonals are merged into the one with the most
votes. Diagonals with enough votes are verified by aligning the template with the surrounding words.
"""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    translate,
    xxhash64,
)

from casework.llm.license_templates import TEMPLATES, Template
from casework.llm.rows import deduplicate_by_key
from casework.llm.tasks import Batches, map_batches
from casework.llm.words import as_bytes
from casework.operators.joins import KeySet
from casework.operators.lineage import materialize_to_parquet

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Limits the size of the broadcast template n-grams, which take about 40 bytes each.
MAX_TEMPLATE_WORDS = 1_000_000

_WORD_BYTES_REGEX = re.compile(WORD_PATTERN.encode())
_SPAN_SCHEMA = (
    "struct<start: long, end: long, template: long, label: string, similarity: double>"
)
_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "template": pa.int64(),
        "label": pa.string(),
        "similarity": pa.float64(),
    }
)


class _CompiledTemplate(NamedTuple):
    """A tokenized template with its n-gram size and maximum edit distance."""

    label: str
    words: list[bytes]
    width: int
    edits: int

    @property
    def grams(self) -> list[list[str]]:
        words = [word.decode() for word in self.words]
        return [words[i : i + self.width] for i in range(len(words) - self.width + 1)]

    @property
    def quorum(self) -> int:
        """Minimum votes for a match: the number of n-grams left intact by worst-case edits."""
        return len(self.words) - self.width + 1 - self.width * self.edits


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Return ``n_words`` and the license ``spans`` for each document (``doc_id``, ``text``).

    Text is split into words on ASCII control characters, spaces and punctuation, and ASCII letters
    are lowercased. Each span has zero-based ``start`` and ``end`` word offsets, the ``template``
    index, its ``label``, and a ``similarity`` of 1 - edit distance / template word count. Spans are
    sorted and may overlap. A template's tolerance is capped so at least one n-gram stays intact.

    Null or empty texts have no words or spans, and long texts are not truncated. Document IDs are
    deduplicated with ``deduplicate_by_key``.
    """
    patterns = [_compile_template(template, ngram_size) for template in templates]
    if not 0 < sum(len(pattern.words) for pattern in patterns) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have from 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    docs = deduplicate_by_key(docs.select(col("doc_id").cast("long"), "text"), "doc_id")
    votes = materialize_to_parquet(_count_votes(docs, patterns))
    candidates = materialize_to_parquet(
        _find_peaks(votes.filter("template IS NOT NULL"), patterns)
    )

    def verify_batches(batches: Batches) -> Batches:
        for batch in batches:
            rows = zip(as_bytes(batch["text"]), batch["peaks"].to_pylist(), strict=True)
            spans = [
                _verify_candidates(_tokenize(text), peaks, patterns)
                for text, peaks in rows
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                }
            )

    candidate_docs = KeySet(candidates, "doc_id").keep(docs).join(candidates, "doc_id")
    matches = map_batches(
        candidate_docs, verify_batches, f"doc_id long, spans array<{_SPAN_SCHEMA}>"
    )
    word_counts = votes.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words")
    )
    return word_counts.join(matches, "doc_id", "left").withColumn(
        "spans", coalesce("spans", array())
    )


def _compile_template(template: Template, ngram_size: int) -> _CompiledTemplate:
    words = _tokenize(template.text.encode())
    if not words:
        raise ValueError(f"a template for {template.label} has no words")
    width = min(ngram_size, len(words))
    max_edits = min(int(template.tolerance * len(words)), len(words) // width - 1)
    return _CompiledTemplate(template.label, words, width, max_edits)


def _tokenize(text: bytes) -> list[bytes]:
    return _WORD_BYTES_REGEX.findall(text.lower())


def _count_votes(docs: DataFrame, patterns: list[_CompiledTemplate]) -> DataFrame:
    """Count ``votes`` per document, template and diagonal.

    Every document gets at least one row, so its word count is available even without a match.
    """
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(coalesce(lowercased, lit("")), lit(WORD_PATTERN), 0)
    pos = col("place")
    hashes = [_ngram_hash(pos, width) for width in sorted({p.width for p in patterns})]
    positions = sequence(lit(0), greatest(size("words") - 1, lit(0)))
    ngrams = (
        docs.select("doc_id", words.alias("words"))
        .select("doc_id", "words", explode(positions).alias("place"))
        .select(
            "doc_id", size("words").alias("n_words"), pos, array(*hashes).alias("grams")
        )
        .select("doc_id", "n_words", pos, explode_outer("grams").alias("gram"))
    )
    return (
        ngrams.join(
            broadcast(_build_template_ngrams(docs.sparkSession, patterns)),
            "gram",
            "left",
        )
        .filter(col("template").isNotNull() | (pos == 0))
        .groupBy(
            "doc_id", "n_words", "template", (pos - col("offset")).alias("diagonal")
        )
        .agg(count("*").alias("votes"))
    )


def _ngram_hash(pos: Column, width: int) -> Column:
    """Hash ``width`` words from ``pos``. N-grams truncated by the end of the text never match."""
    return xxhash64(lit(width), *(get("words", pos + i) for i in range(width)))


def _build_template_ngrams(
    spark: SparkSession, patterns: list[_CompiledTemplate]
) -> DataFrame:
    rows = [
        {"template": template_idx, "offset": offset, "words": ngram}
        for template_idx, pattern in enumerate(patterns)
        for offset, ngram in enumerate(pattern.grams)
    ]
    # Spark hashes an array element by element, so this is consistent with _ngram_hash.
    ngram_hash = xxhash64(size("words"), "words").alias("gram")
    return spark.createDataFrame(pa.Table.from_pylist(rows)).select(
        "template", "offset", ngram_hash
    )


def _find_peaks(votes: DataFrame, patterns: list[_CompiledTemplate]) -> DataFrame:
    """Find each document's locally maximal diagonals whose neighbourhood has enough total votes."""
    template_idx = col("template").cast("int")
    max_edits = get(lit([pattern.edits for pattern in patterns]), template_idx)
    min_votes = get(lit([pattern.quorum for pattern in patterns]), template_idx)
    radius = max(pattern.edits for pattern in patterns)
    diagonal = col("diagonal")
    window = (
        Window.partitionBy("doc_id", "template")
        .orderBy(diagonal)
        .rangeBetween(-radius, radius)
    )
    neighbours = F.filter(
        "around", lambda other: F.abs(other.diagonal - diagonal) <= max_edits
    )
    total_votes = aggregate(
        neighbours.votes, lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        votes.withColumn(
            "around", collect_list(struct("votes", "diagonal")).over(window)
        )
        .filter(
            (array_max(neighbours).diagonal == diagonal) & (total_votes >= min_votes)
        )
        .groupBy("doc_id")
        .agg(collect_list(struct("template", "diagonal")).alias("peaks"))
    )


def _verify_candidates(
    words: list[bytes], peaks: list[dict], patterns: list[_CompiledTemplate]
) -> list[tuple]:
    spans = set()
    for peak in peaks:
        template_idx = peak["template"]
        diagonal = peak["diagonal"]
        label, query, _, max_edits = patterns[template_idx]
        offset = max(diagonal - max_edits, 0)
        edits, start, end = align_words(
            query, words[offset : diagonal + len(query) + max_edits]
        )
        if edits <= max_edits:
            spans.add(
                (
                    offset + start,
                    offset + end,
                    template_idx,
                    label,
                    1 - edits / len(query),
                )
            )
    return sorted(spans)


def align_words(query: list[bytes], words: list[bytes]) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the span of ``words`` closest to ``query``."""
    if query == words:
        return 0, 0, len(words)
    vocab = {word: word_id for word_id, word in enumerate(query)}
    word_ids = np.array([vocab.get(word, -1) for word in words], np.int64)
    # Pack each DP cell as edits * edit_cost + start to track where the best alignment begins.
    edit_cost = len(words) + 1
    row = np.arange(edit_cost)
    gap_costs = np.arange(edit_cost) * edit_cost
    for word in query:
        next_row = row + edit_cost
        np.minimum(
            next_row[1:],
            row[:-1] + edit_cost * (word_ids != vocab[word]),
            out=next_row[1:],
        )
        row = np.minimum.accumulate(next_row - gap_costs) + gap_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), edit_cost), end
