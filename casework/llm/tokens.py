"""Batch tokenization that produces exactly the token IDs defined by a ``tokenizers`` file.

A tokenizer that discards whitespace encodes each word independently of its context, so each
distinct word in a batch is encoded only once. Plain words take a much faster vectorized path.
Other words, and other kinds of tokenizer, fall back to the library.
"""

import json
import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from casework.llm.merges import MergeTable
from casework.llm.tasks import from_binary, to_binary
from casework.llm.words import TokenizedTexts, as_bytes

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 200_000

# Normalizer and pre-tokenizer config of lowercasing tokenizers with an end-of-word suffix.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _PRETOKENIZER_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_WORDWISE_MODEL = {
    "type": "BPE",
    "dropout": None,
    "continuing_subword_prefix": None,
    "end_of_word_suffix": "</w>",
    "ignore_merges": False,
}

# Plain words contain only characters that are stable across Unicode versions and cannot start a
# contraction or a special token.
_ACCENTED_LETTERS = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PLAIN_CHARS = (
    re.sub("['<]", "", string.ascii_letters + string.digits + string.punctuation)
    + _ACCENTED_LETTERS
)
_PLAIN_WORD_PATTERN = f"^[{re.escape(_PLAIN_CHARS)}]+$"
_LETTER, _DIGIT, _OTHER = range(3)
_BYTE_CLASSES = np.array(
    [
        _LETTER if n > 127 or chr(n).isalpha() else _OTHER - chr(n).isdigit()
        for n in range(256)
    ],
    np.uint8,
)


class Encoder:
    """Per-worker tokenizer with a vectorized BPE fast path."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encode_word = lru_cache(MAX_CACHED_WORDS)(self._encode)
        self._merges = None
        config = json.loads(tokenizer_json)
        if not _is_wordwise(config):
            return
        vocab = config["model"]["vocab"]
        merge_pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self._merges = MergeTable(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs])
        )
        # Token ID of each byte inside a pre-token (row 0) and at the end of one (row 1).
        self._byte_ids = np.zeros((2, 256), np.uint16)
        for character in _PLAIN_CHARS:
            ((symbols, _),) = self._tokenizer.pre_tokenizer.pre_tokenize_str(character)
            for byte, symbol in zip(character.encode(), symbols, strict=True):
                self._byte_ids[:, byte] = vocab[symbol], vocab[f"{symbol}</w>"]

    def encode(
        self, texts: pa.Array, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and per-text offsets. ``words`` is ``texts`` split into words."""
        if self._merges is None:
            return from_binary(
                pa.array(map(self._encode, as_bytes(texts)), pa.binary()), np.uint32
            )
        vocabulary = words.vocabulary
        is_short = pc.less_equal(
            pc.binary_length(vocabulary), MergeTable.MAX_PIECE_LENGTH
        )
        is_plain = pc.and_(
            is_short, pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN)
        )
        fallback_ids = [
            (
                self._encode_word(word)
                if len(word) <= MergeTable.MAX_PIECE_LENGTH
                else self._encode(word)
            )
            for word in as_bytes(vocabulary.filter(pc.invert(is_plain)))
        ]
        encoded = [
            self._encode_plain(vocabulary.filter(is_plain)),
            pa.array(fallback_ids, pa.binary()),
        ]
        mask = is_plain.to_numpy(zero_copy_only=False)
        indices = (
            np.where(mask, np.cumsum(mask), len(encoded[0]) + np.cumsum(~mask)) - 1
        )
        ids, offsets = from_binary(
            pa.concat_arrays(encoded).take(indices[words.codes]), np.uint32
        )
        return ids, offsets[words.bounds]

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Pre-tokenize into letter runs, single digits and punctuation runs, then apply BPE."""
        data, word_offsets = from_binary(pc.utf8_lower(words), np.uint8)
        classes = _BYTE_CLASSES[data]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] == _DIGIT)
        is_boundary[word_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        symbols = self._byte_ids[0][data]
        ends = offsets[1:] - 1
        symbols[ends] = self._byte_ids[1][data[ends]]
        ids, id_offsets = self._merges.apply(symbols, offsets)
        return to_binary(
            ids.astype(np.uint32), id_offsets[np.searchsorted(offsets, word_offsets)]
        )

    def _encode(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32).tobytes()


def _is_wordwise(config: dict) -> bool:
    model = config["model"]
    return (
        all(config[step] == expected for step, expected in _WORDWISE_STEPS.items())
        and all(
            model.get(name) == expected for name, expected in _WORDWISE_MODEL.items()
        )
        and max(len(model["vocab"]), len(model["merges"])) <= MergeTable.MAX_IDS
        and all(
            re.fullmatch(r"<\S+", token["content"]) for token in config["added_tokens"]
        )
    )
