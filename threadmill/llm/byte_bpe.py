"""Vectorized byte-level BPE tokenization of text columns.

Byte-level BPE splits text into pre-tokens with a fixed regex and encodes each one independently.
This module finds the boundaries for a whole batch at once and calls the ``tokenizers`` library only
for pre-tokens missing from the worker's cache.
"""

from __future__ import annotations

import json
import re
import sys
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from threadmill.llm.arrays import span_indices, encode_utf8
from threadmill.llm.lookup import ProcessLocalCaches, WordCache

UNSEEN, LETTER, DIGIT, SIGN, SPACE = range(5)
# English contraction suffixes that the byte-level regex splits off along with their apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Vocabularies represent each byte as its Latin-1 character. Space and non-printable bytes are
# mapped to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_NON_PRINTABLE_BYTES] = 256 + np.arange(len(_NON_PRINTABLE_BYTES))


def _spelled(raw: bytes) -> str:
    return _BYTE_TO_UNICODE[np.frombuffer(raw, np.uint8)].tobytes().decode("utf-16-le")


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    unsupported_token_options = "single_word", "lstrip", "rstrip"
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), model["type"]) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that leaves its input unchanged"
        )


class ByteBpe(ProcessLocalCaches):
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file on the driver.

    Output matches ``encode(text, add_special_tokens=False)`` without truncation or padding. As in
    ``tokenizers``, a special token's string in the input is encoded as that token.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_bytes())
        _require_plain_byte_level(config)
        self._json = json.dumps(config | {"truncation": None, "padding": None})
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._specials = sorted(added_tokens, key=len, reverse=True)
        self._special_ids = {
            _spelled(content): [token_id] for content, token_id in added_tokens.items()
        }

    @cached_property
    def cache(self) -> WordCache:
        """The process-local cache of encoded pre-tokens."""
        return WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` into flat token IDs and per-text offsets."""
        raw, offsets = encode_utf8(texts)
        return self.cache.ids(
            raw, self.cuts(raw, offsets), offsets, self.encode_pre_tokens
        )

    def encode_pre_tokens(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``pre_tokens`` with ``tokenizers``; return flat IDs and per-pre-token counts."""
        raw, offsets = encode_utf8(pre_tokens)
        mapped_text = _spelled(raw)
        special_ids = self._special_ids
        tokenize = self._library.model.tokenize
        words = [mapped_text[start:end] for start, end in pairwise(offsets.tolist())]
        id_lists = [
            special_ids.get(word) or [token.id for token in tokenize(word)]
            for word in words
        ]
        return np.fromiter(chain(*id_lists), np.int32), np.fromiter(
            map(len, id_lists), np.int64
        )

    def cuts(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return the pre-token boundaries in ``raw``, whose texts are delimited by ``offsets``."""
        special_starts, special_ends = self._special_spans(raw, offsets)
        is_hard_boundary = np.zeros(len(raw) + 3, bool)
        is_hard_boundary[np.concatenate([offsets, special_starts, special_ends])] = True
        data = np.frombuffer(raw + bytes(3), np.uint8)
        char_classes = self._kinds(raw)
        is_boundary = is_hard_boundary[: len(raw) + 1].copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word. An ASCII space joins that word.
        is_space = char_classes == SPACE
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1 : len(raw)]
        final_byte = data[: len(is_last_space)]
        is_boundary[: len(is_last_space)] |= is_last_space & (final_byte < 0x80)
        is_boundary[1:-1] &= ~(is_last_space & (final_byte == ord(" ")))
        multibyte_ends = np.flatnonzero(is_last_space & (final_byte >= 0x80))
        is_boundary[
            multibyte_ends - np.where(data[multibyte_ends - 1] >= 0xC0, 1, 2)
        ] = True

        apostrophes = np.flatnonzero(
            is_boundary & (data[: len(is_boundary)] == ord("'"))
        )
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for step, byte in enumerate(suffix, 1):
                matches = matches[
                    (data[matches + step] == byte) & ~is_hard_boundary[matches + step]
                ]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        is_boundary[
            span_indices(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        return np.flatnonzero(is_boundary)

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._json)

    @cached_property
    def _known_kinds(self) -> np.ndarray:
        class_table = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)
        class_table[:256] = [self._probe(code_point) for code_point in range(256)]
        return class_table

    def _probe(self, code_point: int) -> int:
        """Classify a character via ``tokenizers``, whose Unicode tables may not match Python's."""
        for char_class, example in ((LETTER, "a"), (DIGIT, "1"), (SIGN, "!")):
            if (
                len(
                    self._library.pre_tokenizer.pre_tokenize_str(
                        example + chr(code_point)
                    )
                )
                == 1
            ):
                return char_class
        return SPACE

    def _kinds(self, raw: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        class_table = self._known_kinds
        char_classes = np.frombuffer(
            bytearray(raw).translate(class_table[:256].tobytes()), np.uint8
        )
        data = np.frombuffer(raw, np.uint8)
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        non_ascii_bytes = data[non_ascii_indices]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(code_points[class_table[code_points] == UNSEEN]):
            class_table[code_point] = self._probe(code_point)
        char_classes[non_ascii_indices] = class_table[code_points][
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return char_classes

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if escaped_tokens := [
            re.escape(token) for token in self._specials if token in raw
        ]:
            pattern = re.compile(b"|".join(escaped_tokens))
            for start, end in pairwise(offsets):
                spans += [match.span() for match in pattern.finditer(raw, start, end)]
        return np.array(spans, np.int64).reshape(-1, 2).T
