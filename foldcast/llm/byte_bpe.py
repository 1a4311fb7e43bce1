"""Byte-level BPE vocabularies in the JSON format of the `tokenizers` library."""

import json
import re
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from foldcast.llm.arrays import from_byte_buffer
from foldcast.llm.fragments import FragmentProcessor, read_vocabulary

# The UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class ByteBpe:
    """A broadcastable vocabulary. It is serialized as raw file contents; each worker builds the tokenizer lazily."""

    def __init__(self, path: str):
        self._file = read_vocabulary(path)
        config = json.loads(self._file)
        _require_plain_byte_level(config, path)
        self.added = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        added_token_bytes = set("".join(self.added).encode())
        added_lead_bytes = {token.encode()[0] for token in self.added}
        letters = set(string.ascii_letters.encode())
        self._letter = _build_byte_mask(letters)
        self._ends_word = _build_byte_mask(
            set(range(0x80)) - letters - added_token_bytes
        )
        self._takes_space = _build_byte_mask(
            set(range(0x21, 0x100)) - set(UNICODE_SPACE_LEAD_BYTES) - added_lead_bytes
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def merge_ranks(self) -> dict[tuple[str, str], int]:
        merges = json.loads(self._file)["model"]["merges"]
        return {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(merges)
        }

    @cached_property
    def added_pattern(self) -> re.Pattern:
        """A regex matching the added tokens, such as end-of-text, which always encode as a single token."""
        return re.compile("|".join(map(re.escape, self.added)) or "(?!)")

    @cached_property
    def encoder(self) -> FragmentProcessor:
        return FragmentProcessor(self.find_cuts, self._encode, pa.binary())

    def find_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed pre-tokenizer boundaries: at a word's leading space and after its last letter."""
        raw_bytes = data.tobytes()
        is_letter, ends_word, allows_prefix_space = (
            np.frombuffer(raw_bytes.translate(table), bool)
            for table in (self._letter, self._ends_word, self._takes_space)
        )
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = is_letter[:-1] & ends_word[1:]
        is_boundary[:-1] |= (data[:-1] == ord(" ")) & allows_prefix_space[1:]
        return is_boundary

    def _encode(self, fragments: list[str]) -> pa.BinaryArray:
        encoding = self.tokenizer.encode(
            fragments, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(fragments) + 1))
        return from_byte_buffer(np.array(encoding.ids, "<u4"), 4 * offsets)


def _build_byte_mask(byte_values: set[int]) -> bytes:
    return bytes(value in byte_values for value in range(256))


def _require_plain_byte_level(config: dict, path: str) -> None:
    """Require the standard split regex and unconditional merges, which exact boundaries and merge counts rely on."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    is_supported = (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            " " in token["content"]
            or token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
