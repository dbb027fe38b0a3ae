"""Tokenizer files as used inside Spark tasks."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Characters that are encoded in one call; bounds the memory of long texts' encodings.
CHARS_AT_ONCE = 1 << 18

#: How byte-level tokenizers split text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def merger(state: dict):
    """A fast encoder with the vocabulary of a plain byte-level tokenizer, else None.

    Token ids must rise in the order of the merges, so that they also rank them.
    """
    before, model = state["pre_tokenizer"] or {}, state["model"]
    if before.get("type") != "ByteLevel" or not before.get("use_regex", True) or before["add_prefix_space"] or state["normalizer"]:
        return None
    vocabulary, special = model["vocab"], {token["content"] for token in state["added_tokens"]}
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    made = [vocabulary[a + b] for a, b in pairs]
    if made != sorted(made) or model.get("dropout") or model.get("ignore_merges"):
        return None
    import tiktoken

    code = byte_characters()
    ranks = {bytes(code[c] for c in token): rank for token, rank in vocabulary.items() if token not in special}
    return tiktoken.Encoding("merger", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class FileEncoder:
    """Encodes texts as the tokenizers library does with a ``.json`` file.

    Where the file allows it, a faster merger with the same vocabulary does
    the work. Texts that contain one of the tokenizer's special strings always
    go to the library.
    """

    def __init__(self, path: str):
        # Tasks already run in parallel; threads of their own would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        state = json.loads(self.tokenizer.to_str())
        self.merger = merger(state)
        self.special = [token["content"] for token in state["added_tokens"]]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for text in texts:
            if self.merger and not any(word in text for word in self.special):
                yield self.merger.encode_to_numpy(text, disallowed_special=())
            else:
                found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
                yield np.array(found[0].ids, dtype=np.uint32)


class SentenceEncoder:
    """Encodes texts with a sentencepiece model."""

    def __init__(self, path: str):
        import sentencepiece

        self.tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for ids in self.tokenizer.encode(texts, num_threads=1):
            yield np.array(ids, dtype=np.uint32)


@lru_cache(maxsize=4)
def _loaded(path: str) -> FileEncoder | SentenceEncoder:
    """The encoder of a file, made once per Python worker."""
    return SentenceEncoder(path) if path.endswith(".model") else FileEncoder(path)


def encode(path: str, texts: list[str]) -> Iterator[np.ndarray]:
    """Token ids of each whole text, without begin, end or added special tokens.

    ``path`` names a ``.json`` file of the tokenizers library or a ``.model``
    file of sentencepiece; executors read it from their own disk.
    """
    encoder, start = _loaded(path), 0
    while start < len(texts):
        stop, chars = start, 0
        while stop < len(texts) and (stop == start or chars + len(texts[stop]) <= CHARS_AT_ONCE):
            chars += len(texts[stop])
            stop += 1
        yield from encoder.encode(texts[start:stop])
        start = stop
