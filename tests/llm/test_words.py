"""Tests for vectorised word tokenisation and hashing."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from scenecat.llm.words import Words, blocks

TEXT_LISTS = st.lists(
    st.none() | st.text("aB \t\n\x0b\x1c\0É\u00a0😀.", max_size=40), max_size=6
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXT_LISTS)
def test_words_match_regex_split_and_hashes_do_not_collide(texts):
    expected = [
        re.findall(r"[^ \t-\r]+", (text or "").replace("B", "b")) for text in texts
    ]
    flattened = [word for text in expected for word in text]
    words = Words.between_spaces(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == flattened
    assert words.spaced()[0].decode() == "".join(f"{word} " for word in flattened)
    hashes = words.hashes().tolist()
    assert len(set(zip(flattened, hashes))) == len(set(flattened)) == len(set(hashes))


def test_alphanumeric_lowercases_and_strips_punctuation_in_unicode_text():
    words = Words.alphanumeric(pa.array(["«ÉTÉ», Ünd—so_2!!", None, "…"]))
    assert words.strings().to_pylist() == ["été", "ünd", "so", "2"]


def test_blocks_cover_batch_without_splitting_texts():
    texts = pa.array(["aaa", None, "bbb", "c" * 50, "d", ""])
    assert blocks(texts, 5) == [slice(0, 3), slice(3, 4), slice(4, 6)]
