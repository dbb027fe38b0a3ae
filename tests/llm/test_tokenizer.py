"""Ids equal those of the tokenizers library, odd characters and special strings included."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from alertlens.llm.tokenizer import encode

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
LIBRARY = {name: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in FILES}
PARTS = [" ", "  ", "\n", "\t", "\r", "\x1c", "\x1f", "\x85", "\xa0", " ", "　", "​", "a", "It's", "'s", "'", "é", "12", "½", "...", "<|endoftext|>", "中文", "😀", "_", "\x00"]


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PARTS) | st.characters(codec="utf-8"), max_size=12).map("".join), max_size=4))
def test_equals_whole_texts(name, texts):
    found = encode(os.path.join(os.environ["TOKENIZER_DIR"], name), texts)
    assert [ids.tolist() for ids in found] == [LIBRARY[name].encode(t, add_special_tokens=False).ids for t in texts]
