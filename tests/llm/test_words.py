"""Word hashes agree with words: equal for equal words wherever they stand, different otherwise."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from shardfit.llm import words


@given(st.text(alphabet="ab é\n\t\r\x0b\x1c\u2003", max_size=200), st.integers(1, 20))
def test_hashes_tell_words_apart(text, window):
    data, old = text.encode(), words.WINDOW
    words.WINDOW = window
    try:
        hashes, starts = words.word_hashes(data)
    finally:
        words.WINDOW = old
    split = data.split()
    assert len(hashes) == len(starts) == len(split)
    assert len(set(zip(split, hashes.tolist()))) == len(set(split)) == len(set(hashes.tolist()))
    assert all(data[s:].startswith(w) for s, w in zip(starts, split))


def test_many_words_have_different_hashes():
    made = [f"{i:x}w{i % 7}".encode() for i in range(200_000)]
    assert len(set(words.word_hashes(b" ".join(made))[0].tolist())) == len(made)
