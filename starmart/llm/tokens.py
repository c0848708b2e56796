"""Tokenize text with a `tokenizers` vocabulary file and detect sentence boundaries in the ids."""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Very long words or whitespace runs slow tiktoken down or overflow its stack.
_LONG_RUN_PATTERNS = ("[^ ]{500}", "[^!-~]{500}")

_SENTENCE_END_PATTERN = re.compile(r"""[.!?…]["'”’»)\]]*\Z""")
_SENTENCE_TERMINATORS = tuple("\n。！？")


class Vocabulary:
    """A tokenizer that is loaded once on the driver and serialized with the tasks.

    `path` defaults to `DEFAULT_VOCABULARY` in the directory set by `TOKENIZER_DIR`. Standard
    byte-level BPE uses tiktoken, which produces the same ids about five times as fast.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._definition = tokenizer.to_str()
        self._fast_settings = _to_tiktoken_settings(json.loads(self._definition))
        tokens = [
            tokenizer.decode([token_id])
            for token_id in range(tokenizer.get_vocab_size())
        ]
        self._is_mark = np.array(
            [bool(_SENTENCE_END_PATTERN.search(token)) for token in tokens]
        )
        self._is_stop = np.array(
            [token.endswith(_SENTENCE_TERMINATORS) for token in tokens]
        )
        self._opens_word = np.array([token.startswith(" ") for token in tokens])

    def encoder(self) -> Callable[[pa.Array], Iterator[np.ndarray]]:
        """Return a function that encodes texts without adding special tokens. Create one per task."""
        fast_encoder = self._fast_settings and tiktoken.Encoding(
            "vocabulary", **self._fast_settings
        )
        get_fallback_tokenizer = cache(lambda: Tokenizer.from_str(self._definition))

        def encode(texts: pa.Array) -> Iterator[np.ndarray]:
            raw_bytes = texts.cast(pa.large_binary())
            long_run_mask = pc.or_(
                *(
                    pc.match_substring_regex(raw_bytes, pattern)
                    for pattern in _LONG_RUN_PATTERNS
                )
            )
            for text, has_long_run in zip(texts, long_run_mask.to_pylist()):
                if fast_encoder and not has_long_run:
                    yield fast_encoder.encode_to_numpy(
                        text.as_py(), allowed_special="all"
                    )
                else:
                    ids = (
                        get_fallback_tokenizer()
                        .encode(text.as_py(), add_special_tokens=False)
                        .ids
                    )
                    yield np.array(ids, np.uint32)

        return encode

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Flag tokens that end a line or are sentence-final punctuation followed by a space."""
        is_sentence_end = self._is_stop[ids]
        is_sentence_end[:-1] |= self._is_mark[ids[:-1]] & self._opens_word[ids[1:]]
        return is_sentence_end


def _to_tiktoken_settings(definition: dict[str, Any]) -> dict[str, Any] | None:
    """Return equivalent tiktoken settings, or None if not byte-level BPE with ids in merge order."""
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
        or any(model[option] for option in unsupported_options)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or np.any(np.diff([model["vocab"][a + b] for a, b in model["merges"]]) <= 0)
    ):
        return None
    # The vocabulary file stores visible bytes as is and maps the rest to code points from 256 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    code_point_to_byte = dict(enumerate(remapped_bytes, 256))
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    return {
        "pat_str": _BYTE_LEVEL_SPLIT,
        "mergeable_ranks": ranks,
        "special_tokens": special_tokens,
    }
