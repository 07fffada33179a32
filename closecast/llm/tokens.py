"""Batched byte-level BPE tokenization that encodes each distinct word only once per slice."""

import json
import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from closecast.llm import batches

DEFAULT_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex that splits a text before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that map to their own code point in the vocabulary. The rest map to code points from 256 up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Bytes to encode per slice. Encoding uses many times the input size in memory.
ENCODING_BYTES = 2 << 20

# Texts are always split inside this separator, so no word can contain it.
_DIVIDER, _DIVIDER_ID = " < >", 2**31 - 1


class ByteLevelTokenizer:
    """Produces the same ids as the ``tokenizers`` library for a byte-level BPE file, but merges
    with ``tiktoken``, which is several times faster. Special tokens in a text map to their own ids.

    The file is read on the driver. It defaults to ``DEFAULT_FILE`` in the directory given by the
    ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
        )
        if config["normalizer"] or not is_plain:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable)}
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in self.specials
        }

    def encode(self, texts: pa.Array | pa.ChunkedArray, end_id: int) -> pa.Array:
        """Encode each UTF-8 text as little-endian uint32 token ids, followed by ``end_id``."""
        batch_iter = batches.iter_slices([pa.table({"body": texts})], ENCODING_BYTES)
        encoded = [self._encode_slice(batch["body"], end_id) for batch in batch_iter]
        return pa.chunked_array(encoded, pa.binary()).combine_chunks()

    def _encode_slice(self, texts: pa.ChunkedArray, end_id: int) -> pa.Array:
        data, text_bounds = batches.flatten_binary(texts)
        # A space starts a new token unless whitespace follows it, so it is a safe split point. In
        # UTF-8, all non-ASCII whitespace begins with one of the bytes C2, E1, E2 and E3.
        next_byte = data[1:]
        non_whitespace = (
            (next_byte > 32) & (next_byte != 0xC2) & (next_byte - np.uint8(0xE1) > 2)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(next_byte)] = (data[:-1] == 32) & non_whitespace
        is_boundary[text_bounds[text_bounds > 0] - 1] = False
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_bounds) - 1, buffers)
        encoded = pc.dictionary_encode(words)
        word_tokens = self._encode_apart(encoded.dictionary.to_pylist()).take(
            encoded.indices
        )
        ids = word_tokens.values.to_numpy()
        eos = end_id.to_bytes(4, "little")
        spans = pairwise(
            word_tokens.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds)]
        )
        return pa.array(
            [ids[start:stop].tobytes() + eos for start, stop in spans], pa.binary()
        )

    def _encode_apart(self, words: list[bytes]) -> pa.Array:
        """Return each word's token ids, using one encoder call with a separator after each word."""
        text = _DIVIDER.encode().join([*words, b""]).decode(errors="replace")
        ids = self._encoding.encode_to_numpy(text, allowed_special="all")
        separator_idx = np.flatnonzero(ids == _DIVIDER_ID)
        bounds = np.append(0, separator_idx - np.arange(len(separator_idx)))
        return batches.list_column(np.delete(ids, separator_idx), bounds)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        special_tokens = self.specials | {_DIVIDER: _DIVIDER_ID}
        return tiktoken.Encoding(
            "byte-level",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )

    def __getstate__(self) -> dict:
        return {"specials": self.specials, "ranks": self.ranks}
