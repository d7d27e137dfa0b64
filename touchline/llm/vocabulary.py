"""Encoding text as token IDs using a pretrained tokenizer file."""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex applied before byte-level BPE merges. The atomic group is only there to avoid backtracking.
_PRETOKENIZER_PATTERN = r"""(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onwards, in order.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer in the `tokenizers` JSON format. It is serialized with the tasks, so executors do not need the file.

    Attributes:
        version: The file's name and a digest of its content.
    """

    version: str
    _definition: str
    _ranks: dict[bytes, int] | None

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a local tokenizer file. Defaults to `DEFAULT_VOCABULARY_FILE` in `$TOKENIZER_DIR`."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
        file_path = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
        )
        content = file_path.read_bytes()
        version = f"{file_path.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        return cls(version, content.decode(), _extract_merge_ranks(json.loads(content)))

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes a text as uint32 token IDs, without truncation. Create one per task.

        Special tokens are not added, and any in the input are encoded as ordinary text. Standard byte-level BPE
        vocabularies use `tiktoken`, which produces the same IDs four times as fast and with far less memory.
        """

        @cache
        def get_hf_tokenizer() -> Tokenizer:
            tokenizer = Tokenizer.from_str(self._definition)
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        def encode_with_hf(text: str) -> np.ndarray:
            return np.array(
                get_hf_tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
            )

        if self._ranks is None:
            return encode_with_hf
        encoding = tiktoken.Encoding(
            "",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

        def encode_with_tiktoken(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                # tiktoken's regex engine fails on about a million consecutive spaces, so fall back to `tokenizers`.
                return encode_with_hf(text)

        return encode_with_tiktoken


def _extract_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs for a standard byte-level BPE with IDs in merge order; otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_standard_bpe = (
        model.get("type") == "BPE"
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not definition.get("normalizer")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
    if not is_standard_bpe:
        return None
    unprintable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    code_point_to_byte = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(unprintable_bytes, 256)
    )
    tokens = [
        *map(chr, code_point_to_byte),
        *("".join(pair).replace(" ", "") for pair in model["merges"]),
    ]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        token.translate(code_point_to_byte).encode("latin-1"): token_id
        for token, token_id in zip(tokens, ids)
    }
