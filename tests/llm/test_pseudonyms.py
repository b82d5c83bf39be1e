"""Pseudonyms: same form, linked between documents, different for different values, and undisturbed text."""

from __future__ import annotations

import datetime
import re

import pytest

from shardfit.llm.pseudonyms import permuted_number, permuted_text, pseudonymise

# Personal details made up for this test.
VALUES = {
    "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}",
    "555-123-4567": r"\d{3}-\d{3}-\d{4}",
    "192.168.10.7": r"\d{1,3}(\.\d{1,3}){3}",
    "1984-02-29": r"\d{4}-\d\d-\d\d",
    "29.02.1984": r"\d\d\.\d\d\.\d{4}",
    "jane.doe7@example.org": r"[a-z]{4}\.[a-z]{3}\d@example\.org",
}


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_values_keep_their_form_and_stay_linked(spark):
    rows = [(i, f"first é {v} then {v}.") for i, v in enumerate(VALUES)] + [(10 + i, f"Elsewhere: {v}") for i, v in enumerate(VALUES)]
    found = {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "test").collect()}
    for i, (value, form) in enumerate(VALUES.items()):
        new = found[10 + i].text.removeprefix("Elsewhere: ")
        assert re.fullmatch(form, new) and new != value
        assert found[i].text == f"first é {new} then {new}." and found[i].n_replaced == 2
    new = found[10].text.removeprefix("Elsewhere: ")
    assert luhn(new)
    written = [found[13].text[-10:], found[14].text[-10:]]
    assert datetime.date.fromisoformat(written[0]) == datetime.datetime.strptime(written[1], "%d.%m.%Y").date()


def test_other_numbers_stay(spark, odd_docs, odd_rows, no_docs):
    texts = ["4111 1111 1111 1112", "999.1.1.1", "1984-02-30", "version 1.2.3", "1234", "", None, "no numbers"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: (r.text, r.n_replaced) for r in pseudonymise(docs, "test").collect()} == {i: (t, 0) for i, t in enumerate(texts)}
    same = sorted((str((r.doc_id, r.text)) for r in pseudonymise(odd_docs, "test").collect()))
    assert same == sorted(str((r[0], r[1])) for r in odd_rows)
    assert pseudonymise(no_docs, "test").count() == 0
    with pytest.raises(ValueError):
        pseudonymise(docs, "a'b")


def test_permutations_lose_nothing(spark):
    moved = spark.range(17 * 43).selectExpr(f"{permuted_number('id', (17, 43), 'test', 'date')} AS new")
    assert sorted(r.new for r in moved.collect()) == list(range(17 * 43))
    texts = spark.range(1000).selectExpr("lpad(CAST(id AS string), 3, '0') AS old").selectExpr(f"{permuted_text('old', 'test', 'phone')} AS new")
    assert sorted(r.new for r in texts.collect()) == [f"{i:03}" for i in range(1000)]


def test_long_strings_are_read_once(spark):
    """Unbroken strings of a million characters take seconds; read from each of their letters they would take hours."""
    texts = ["aB3" * 333_333, "x-" * 500_000, "7" * 1_000_000, "ab" * 100_000 + "@example.org", "._" * 20 + "jane.doe7@example.org"]
    docs = spark.createDataFrame([*enumerate(texts), (9, "jane.doe7@example.org")], "doc_id long, text string")
    found = {r.doc_id: r for r in pseudonymise(docs, "test").collect()}
    assert [found[i].text == text for i, text in enumerate(texts)] == [True, True, True, False, False]
    assert found[4].text == "._" * 20 + found[9].text
