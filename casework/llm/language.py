"""Language identification by cross-parsing (Ziv and Merhav, IEEE Trans. Inf. Theory 1993).

A text is greedily split, left to right, into the longest phrases that occur in a language's
reference text. A suffix automaton finds them with one transition per byte. Encoding a phrase costs
about log2(reference length) bits, so the phrase count estimates the cross-entropy. The language
with the lowest estimate is predicted.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from casework.llm.tasks import prepare_workers, text_slices
from casework.operators.lineage import materialize_to_parquet
from casework.operators.versions import top_n_per_group

UNDETERMINED = "und"
EXCERPT_CHARACTERS = 160
# Texts are split into lanes of this size for vectorized parsing. Phrases cannot span lanes.
LANE_BYTES = 256

# ASCII non-letters carry no language signal, so map them to spaces.
_LETTER_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


class CrossParser:
    """Suffix automaton of a reference text, extended so that a mismatch starts a new phrase."""

    def __init__(self, reference: bytes) -> None:
        alphabet = sorted(set(reference))
        self._symbols = np.zeros(256, np.uint8)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._width = width = len(alphabet) + 1

        # The first rows are phrase-start states, one per symbol. Unseen bytes map to symbol 0.
        states = _build_suffix_automaton(
            self._symbols[np.frombuffer(reference, np.uint8)].tolist()
        )
        table = np.tile(np.arange(width, dtype=np.int32), (width + len(states), 1))
        sources = np.repeat(np.arange(len(states)), [len(edges) for edges in states])
        symbols = [symbol for edges in states for symbol in edges]
        table[width + sources, symbols] = [
            width + dst for edges in states for dst in edges.values()
        ]
        table[1:width] = table[table[width, 1:]]
        self._table = (table * width).ravel()
        # A phrase is encoded as either an offset into the reference or a literal byte.
        self.bits_per_phrase = np.log2(len(reference) + 256)

    def phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each lane (one column of the byte matrix)."""
        state = np.zeros(lanes.shape[1], np.int32)
        counts = np.zeros(lanes.shape[1], np.int32)
        for byte_row in lanes:
            state = self._table.take(state + self._symbols.take(byte_row))
            counts += state < self._width**2
        return counts


@dataclass
class LanguageModel:
    """One reference text per language. Each worker lazily builds and caches the automata."""

    references: dict[str, bytes]

    @cached_property
    def _parsers(self) -> list[CrossParser]:
        return [CrossParser(reference) for reference in self.references.values()]

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Return the code length in bits of each text under each language."""
        encoded = [normalized(text) for text in texts]
        padding = np.array(
            [LANE_BYTES - len(content) % LANE_BYTES for content in encoded]
        )
        padded = [
            content + bytes(n)
            for content, n in zip(encoded, padding.tolist(), strict=True)
        ]
        lanes = (
            np.frombuffer(b"".join(padded), np.uint8).reshape(-1, LANE_BYTES).T.copy()
        )
        offsets = np.cumsum([0, *map(len, padded[:-1])]) // LANE_BYTES
        # References contain no zero bytes, so each padding byte counts as exactly one phrase.
        return np.column_stack(
            [
                (np.add.reduceat(parser.phrases(lanes), offsets) - padding)
                * parser.bits_per_phrase
                for parser in self._parsers
            ]
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang`` and ``score``. Texts are never truncated.

        The score is the fraction of bits saved relative to the second-best language. It is 0 for a
        tie, which resolves to the first language, and 1 if the model has only one language. Null
        texts and texts without letters get ``und`` with score 0, as do all texts if the model is
        empty.
        """
        spark = SparkSession.active()
        prepare_workers(spark)
        model_bc = spark.sparkContext.broadcast(LanguageModel(self.references))

        @arrow_udf("lang string, score double")
        def detect_language(texts: pa.Array) -> pa.Array:
            langs = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            for chunk in text_slices(texts):
                indexed_texts = enumerate(texts[chunk].to_pylist(), chunk.start)
                valid_texts = {
                    i: s for i, s in indexed_texts if s and any(map(str.isalpha, s))
                }
                if valid_texts and model_bc.value.references:
                    rows = list(valid_texts)
                    langs[rows], scores[rows] = model_bc.value.best(
                        list(valid_texts.values())
                    )
            fields = [pa.array(langs, pa.string()), pa.array(scores)]
            return pa.StructArray.from_arrays(fields, ["lang", "score"])

        return detect_language(make_valid_utf8(text))

    def best(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the best language and its score for each text. Texts must contain a letter."""
        bits = self.code_lengths(texts)
        lowest, second = np.sort(np.column_stack([bits, np.full(len(bits), np.inf)]))[
            :, :2
        ].T
        return (
            np.array(list(self.references), object)[bits.argmin(axis=1)],
            1 - lowest / second,
        )


def fit_language_model(
    docs: DataFrame, excerpts_per_language: int = 400, max_excerpts: int = 4_000
) -> LanguageModel:
    """Fit a model on labelled documents (``doc_id``, ``text``, ``lang``) that contain a letter.

    Each reference consists of up to ``excerpts_per_language`` distinct excerpts, taken from any
    position in up to that many documents. Documents and excerpts are both sampled by hash. To bound
    the model size, each language is capped at an equal share of ``max_excerpts``. Raises
    ``ValueError`` if there are more languages than ``max_excerpts``.
    """
    has_letter = col("text").rlike(r"\p{L}")
    labelled = docs.select("doc_id", "lang", "text").filter(
        isnotnull("lang") & has_letter
    )
    doc_counts = materialize_to_parquet(labelled.groupBy("lang").count())
    if (n_languages := doc_counts.count()) > max_excerpts:
        raise ValueError(
            f"{n_languages} languages cannot share {max_excerpts} excerpts"
        )
    quota = min(excerpts_per_language, max_excerpts // max(n_languages, 1))

    def sample(df: DataFrame, sort_key: Column) -> DataFrame:
        return top_n_per_group(df, ["lang"], [sort_key, "text"], quota, "place").select(
            "lang", "text"
        )

    # Downsample first so a language's task does not receive a full quota from every scan task.
    doc_hash = xxhash64("doc_id", "text")
    downsampled = labelled.join(broadcast(doc_counts), "lang").filter(
        pmod(doc_hash, "count") < 2 * quota
    )
    texts = sample(downsampled, doc_hash).withColumn("text", make_valid_utf8("text"))
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{EXCERPT_CHARACTERS}}}"), 0)
    excerpts = (
        texts.select("lang", explode(chunks).alias("text"))
        .filter(has_letter)
        .distinct()
    )
    by_lang: dict[str, list[str]] = {}
    for lang, excerpt in sorted(sample(excerpts, xxhash64("text")).collect()):
        by_lang.setdefault(lang, []).append(excerpt)
    return LanguageModel(
        {lang: normalized(" ".join(samples)) for lang, samples in by_lang.items()}
    )


def normalized(text: str) -> bytes:
    """Return the lowercased words as UTF-8 bytes, separated by single spaces."""
    return b" ".join(text.lower().encode().translate(_LETTER_TABLE).split())


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Build the minimal automaton that accepts all suffixes and return each state's transitions."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0

    def add_state(edges: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(edges)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = add_state(
            dict(transitions[target]), suffix_links[target], lengths[state] + 1
        )
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions
