"""Merge tables and pre-tokenization loaded from a byte-level BPE tokenizer file."""

import functools
import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skillsift.llm.runtime import ship_package

DEFAULT_FILE = "word_bpe_49k.json"

# Preprocessing config of the lowercasing word tokenizers, as it appears in their files. They drop
# whitespace before applying merges, so each distinct word only needs to be encoded once.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Visible Latin-1 is already NFC, with the same categories and casing in every Unicode version.
_LATIN_WORD = "^[!-~¡-ÿ]+$"
_PIECES_TYPE = pa.list_(pa.binary())

# This byte never occurs in UTF-8, so it can mark a pre-token that represents an added token.
ADDED_TOKEN_MARKER = b"\xff"


def _build_byte_alphabet() -> list[str]:
    """Map bytes to characters: visible bytes to themselves, the rest to U+0100 onwards."""
    replacement_chars = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(replacement_chars)
        for c in map(chr, range(256))
    ]


_ALPHABET = _build_byte_alphabet()
_CHAR_TO_BYTE = {ord(character): byte for byte, character in enumerate(_ALPHABET)}


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Validate a tokenizer file (a few MB) and broadcast its contents to the executors.

    Defaults to ``word_bpe_49k.json`` in the directory set by ``TOKENIZER_DIR``.
    """
    source = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
        "utf-8"
    )
    load_vocabulary(source)
    ship_package(spark)
    return spark.sparkContext.broadcast(source)


@functools.lru_cache(maxsize=2)
def load_vocabulary(source: str) -> "Vocabulary":
    """Parse tokenizer JSON into a vocabulary, cached per process."""
    return Vocabulary(json.loads(source))


class Vocabulary:
    """Lookup tables for a tokenizer. Its truncation, padding and post-processing are ignored."""

    def __init__(self, spec: dict):
        model = spec["model"]
        steps = (spec["pre_tokenizer"] or {}).get(
            "pretokenizers", [spec["pre_tokenizer"] or {}]
        )
        _validate_byte_level_bpe(spec, steps[-1])
        base_spec = spec | {"truncation": None, "padding": None, "post_processor": None}
        self.tokenizer = Tokenizer.from_str(json.dumps(base_spec))
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first))})"
        )
        self.splits_at_spaces = (
            (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and steps[:-1] == [_WORD_SPLIT]
            and not steps[-1]["use_regex"]
            and not regex.search(r"\s", "".join(self.added))
        )

        token_to_id = model["vocab"]
        self.word_end = model["end_of_word_suffix"] or ""
        self.inner_byte_ids = np.array([token_to_id[c] for c in _ALPHABET], np.int32)
        self.last_byte_ids = np.array(
            [token_to_id[c + self.word_end] for c in _ALPHABET], np.int32
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        self.merges = np.array(merges, np.int64).reshape(-1, 3)
        self._ranks = pd.Index((self.merges[:, 0] << 32) + self.merges[:, 1])

        id_to_token = {
            token_id: token for token, token_id in (token_to_id | self.added).items()
        }
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        _validate_merge_order(self.merges, len(tokens))
        self.decodes_bytes = spec["decoder"] is not None
        self.token_names = pa.array(tokens, pa.string())
        self.token_bytes = pa.array(
            [
                token.encode() if token in self.added else _token_to_bytes(token)
                for token in tokens
            ]
        )

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or -1 if the pair has no merge."""
        return self._ranks.get_indexer((left.astype(np.int64) << 32) + right)

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Normalise each text and split it into byte pre-tokens, within which merges apply."""
        is_latin_word = np.zeros(len(texts), bool)
        if self.splits_at_spaces:
            matches = pc.match_substring_regex(texts, _LATIN_WORD)
            for token in self.added:
                matches = pc.and_not(matches, pc.match_substring(texts, token))
            is_latin_word = matches.to_numpy(zero_copy_only=False)
        words = texts.filter(is_latin_word)
        other_texts = texts.filter(~is_latin_word).to_pylist()
        space_delimited = pc.replace_substring_regex(
            pc.utf8_lower(words), _WORD_PATTERN, r"\0 "
        )
        parts = [
            pc.ascii_split_whitespace(pc.ascii_rtrim_whitespace(space_delimited)).cast(
                _PIECES_TYPE
            ),
            pa.array(map(self._cut_text, other_texts), _PIECES_TYPE),
        ]
        indices = (
            np.where(
                is_latin_word,
                np.cumsum(is_latin_word),
                len(words) + np.cumsum(~is_latin_word),
            )
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    def _cut_text(self, text: str) -> list[bytes]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        pieces = []
        for part in self._added_pattern.split(text) if self.added else [text]:
            if part in self.added:
                pieces.append(ADDED_TOKEN_MARKER + part.encode())
            else:
                normalized = normalizer.normalize_str(part) if normalizer else part
                pieces += [
                    _token_to_bytes(piece)
                    for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return pieces


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def _validate_byte_level_bpe(spec: dict, last_step: dict) -> None:
    model = spec["model"]
    unsupported_flags = ["single_word", "lstrip", "rstrip"]
    if spec["normalizer"]:
        unsupported_flags.append("normalized")
    if (
        model["type"] != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "Only byte-level BPE without dropout, prefixes or stripping is supported"
        )


def _validate_merge_order(merges: np.ndarray, n_tokens: int) -> None:
    """Check that no merge creates a pair of an earlier rank, as single-pass encoding requires."""
    ranks = np.arange(len(merges))
    token_ranks = np.full(n_tokens, -1)
    token_ranks[merges[:, 2]] = ranks
    if (token_ranks[merges[:, 2]] != ranks).any() or (
        token_ranks[merges[:, :2]] >= ranks[:, None]
    ).any():
        raise ValueError(
            "Every token must be made by one merge, before any merge that uses it"
        )
