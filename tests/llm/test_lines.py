"""Repeated lines: one occurrence of each group stays."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shardfit.llm import fuzzy_lines
from shardfit.llm.fuzzy_lines import drop_repeated_lines, linked_lines, within_edits

LONG = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon phi chi psi omega"


def test_equal_and_similar_lines_stay_once(spark):
    near = LONG.replace("kappa", "KAPPA,").replace("omega", "omega!")
    rows = [
        (3, f"own words of the third text\n{near}\nshort line"),
        (1, f"first text has some words here\n{LONG}\nshort line\n{LONG}"),
        (2, "call 555 now for a price of 10\nnothing else is said in this one"),
        (4, "Call 777 now, for a price of 99.\n" + LONG + " " + LONG.replace("a", "o")),
        (6, None),
    ]
    found = {r.doc.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].clean_text == f"first text has some words here\n{LONG}\nshort line" and found[1].repeated == [4]
    assert found[2].clean_text == rows[2][1] and found[2].repeated is None
    assert found[3].clean_text == "own words of the third text\nshort line"
    assert found[4].clean_text == LONG + " " + LONG.replace("a", "o")
    assert found[6].clean_text is None


def test_most_lines_with_one_word_changed_are_found(spark):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghiklmnoprstu", k=7)) for _ in range(6000)]
    lines = [words[40 * i : 40 * i + 40] for i in range(100)]
    changed = [[*line[:20], "changed", *line[21:]] for line in lines]
    # Similar in a few words only.
    others = [[*line[:20], *words[4000 + 20 * i : 4020 + 20 * i]] for i, line in enumerate(lines)]
    texts = ["\n".join(" ".join(line) for line in part) for part in (lines, changed, others)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc.doc_id: r.repeated for r in drop_repeated_lines(docs).collect()}
    assert found[0] is None and found[2] is None
    assert len(found[1]) >= 60


def test_every_line_with_a_tenth_of_its_words_edited_is_found(spark):
    draw = random.Random(2)
    words = iter(["".join(draw.choices("abcdefghiklmnoprstu", k=6)) for _ in range(6000)])
    lines = [[next(words) for _ in range(size)] for size in (10, 20, 50) for _ in range(60)]
    edited = []
    for number, line in enumerate(lines):
        new = list(line)
        for place in draw.sample(range(len(line)), len(line) // 10):
            new[place] = next(words) if number % 2 else ""
        edited.append(new)
    texts = ["\n".join(" ".join(line) for line in part) for part in (lines, edited)]
    found = {r.doc.doc_id: r.repeated for r in drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: None, 1: list(range(1, 181))}


@pytest.mark.parametrize("block", [1000, 4])
def test_lines_are_compared_with_all_that_share_a_key(spark, monkeypatch, block):
    monkeypatch.setattr(fuzzy_lines, "BLOCK_LINES", block)
    # Variants in a chain: each is similar to the one before and, further on, to no other.
    words = [f"{a}{b}" for a in "bcdfghklmn" for b in ("aro", "elu")]
    chain = [[w + "x" * (i < 2 * step) for i, w in enumerate(words)] for step in range(11)]
    order = random.Random(3).sample(range(11), 11)
    rows = [(i, " ".join(chain[step])) for i, step in enumerate(order)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("repeated IS NULL").collect()
    assert [r.doc.doc_id for r in found] == [0]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_distance_and_links():
    draw = random.Random(4)
    pairs = [["".join(draw.choices("abc", k=draw.randrange(1, 12))) for _ in range(2)] for _ in range(600)]
    for a, b in pairs:
        assert [within_edits(a, b, most) for most in range(12)] == [edit_distance(a, b) <= most for most in range(12)]
    # The second and third are similar, the first is like neither.
    lines = ["abcdefghijKLMNOPQRST", "abcdefghijklmnopqrst", "abcdefghijklmnopqrsX"]
    assert linked_lines(lines).tolist() == [0, 1, 1] and linked_lines(lines * 4).tolist() == [0, 1, 1] * 4


def test_sim_hashes_pass_all_similar_lines():
    draw = random.Random(5)
    word = lambda: chr(fuzzy_lines.FIRST_LETTER + draw.randrange(fuzzy_lines.LETTERS))
    lines = [[word() for _ in range(size)] for size in (10, 20, 50) for _ in range(1500)]
    edited = [list(line) for line in lines]
    for line in edited:
        for place in draw.sample(range(len(line)), len(line) // 10):
            line[place] = draw.choice([word(), ""])
    a, b = (fuzzy_lines.sim_hashes(["".join(line) for line in part]) for part in (lines, edited))
    different = np.bitwise_count(a ^ b).sum(axis=1)
    assert (different <= fuzzy_lines.DIFFERENT_BITS).all()
    assert (np.bitwise_count(a[1:] ^ a[:-1]).sum(axis=1) > fuzzy_lines.DIFFERENT_BITS).mean() > 0.97


def test_few_lines_with_the_same_common_words_are_compared_word_by_word(monkeypatch):
    """Made-up lines that are half common words, as in prose, and of which every second one has a similar one."""
    draw = random.Random(7)
    letters = lambda size, among: [chr(fuzzy_lines.FIRST_LETTER + draw.randrange(among)) for _ in range(size)]
    lines = [letters(30, 20) + letters(30, 5000) for _ in range(60)]
    similar = [["\U000fffff", *line[1:30], *line[31:]] for line in lines[::2]]
    compared = []
    monkeypatch.setattr(fuzzy_lines, "within_edits", lambda a, b, edits: compared.append(a) or within_edits(a, b, edits))
    roots = linked_lines(["".join(line) for line in lines + similar])
    assert roots.tolist() == [*range(60), *range(0, 60, 2)]
    assert len(compared) <= 35


def test_result_equals_comparing_all_lines(spark):
    """Made-up lines with shared phrases: a line stays if no earlier one is in its group."""
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefghiklmnoprstu", k=5)) for _ in range(300)]
    phrases = [[draw.choice(words) for _ in range(draw.choice((6, 12, 25)))] for _ in range(40)]
    lines = []
    for _ in range(400):
        line = list(draw.choice(phrases))
        for _ in range(draw.randrange(4)):
            line[draw.randrange(len(line))] = draw.choice(words)
        lines.append(line)
    roots = list(range(len(lines)))
    for j, b in enumerate(lines):
        for i, a in enumerate(lines[:j]):
            one, other = ("".join(chr(0x4E00 + words.index(w)) for w in line) for line in (a, b))
            if edit_distance(one, other) <= len(max(a, b, key=len)) // 10:
                low, high = sorted((roots[i], roots[j]))
                roots = [low if r == high else r for r in roots]
    docs = [(n, "\n".join(" ".join(line) for line in lines[n * 10 : n * 10 + 10])) for n in range(40)]
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(4)).collect()
    gone = {r.doc.doc_id * 10 + line - 1 for r in found for line in r.repeated or ()}
    assert gone == {i for i, root in enumerate(roots) if root != i}


def test_odd_rows(odd_docs, odd_rows, no_docs):
    rows = drop_repeated_lines(odd_docs).collect()
    assert len(rows) == len(odd_rows)
    assert {r.doc.doc_id: r.doc.text for r in rows if r.doc.doc_id is not None} == {r[0]: r[1] for r in odd_rows if r[0] is not None}
    found = {r.doc.doc_id: r.clean_text for r in rows}
    assert found[0] == odd_rows[0][1] and found[12] == "" and found[13] == ""
    assert found[14] is None and found[15] == "" and found[17] == "word"
    assert drop_repeated_lines(no_docs).count() == 0


def test_words_and_pairs_are_counted_in_all_lines(spark):
    words = [[1, 2, 3, 4, 10 + i] for i in range(40)]
    rows = [(bytearray((np.array(line) + fuzzy_lines.FIRST_LETTER).astype("<u4").tobytes()),) for line in words]
    ranks = fuzzy_lines._pair_ranks(spark.createDataFrame(rows, "letters binary").repartition(3))
    hashes = fuzzy_lines.letter_hashes(np.array(words[0]))
    _, pairs, _ = fuzzy_lines.word_pairs(hashes, np.zeros(5, int))
    single = (hashes % np.uint64(fuzzy_lines.PAIR_BUCKETS)).astype(int)
    # 40 occurrences are between 2^5 and 2^6.
    assert ranks[single].tolist() == [5, 5, 5, 5, 0] and ranks[pairs].tolist() == [5, 5, 5, 0]
