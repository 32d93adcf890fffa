import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermart.llm.byte_level import ByteLevelTokenizer, byte_level_vocabulary

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def both():
    with open(FILE, encoding="utf-8") as file:
        definition = file.read()
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    return ByteLevelTokenizer(byte_level_vocabulary(definition)), plain


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" \n\t 　\x1c'sa1-é漢😀"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_ids_and_places_of_any_text(both, text):
    fast, plain = both
    ids = fast.encode(text)
    assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
    starts, ends = fast.places(text, ids)
    covered = np.zeros(len(text) + 1, dtype=int)
    for start, end in zip(starts, ends):
        assert start < end
        covered[start:end] += 1
    assert (covered[:-1] > 0).all() and covered[-1] == 0


@pytest.mark.parametrize("gap", [" ", "\n", "　"])
@pytest.mark.parametrize("after", ["", "b", " b"])
def test_very_long_gaps_are_encoded_like_short_ones(both, gap, after):
    fast, _ = both
    short, long = (fast.encode(f"a{gap * n}{after} {gap * n}c") for n in (4096, 4096 + (1 << 20)))
    assert fast.encoding.decode(long.tolist()) == f"a{gap * (4096 + (1 << 20))}{after} {gap * (4096 + (1 << 20))}c"
    assert short[:5].tolist() == long[:5].tolist() and short[-5:].tolist() == long[-5:].tolist()
