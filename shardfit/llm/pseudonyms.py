"""Format-preserving pseudonyms: personal numbers and dates are permuted by a keyed Feistel network within their format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.llm.marks import MARK, STAND_IN, pieces

ROUNDS = 8
# Stands in for the secret that a deployment passes; whoever knows the key can undo the pseudonyms.
EXAMPLE_KEY = "example key"
# Dates from 1900-01-01 to 2099-12-31 are 73,049 days, which is 17 times 4,297.
FIRST_DAY, DATE_PARTS = "DATE'1900-01-01'", (17, 4297)

# A name begins where a run of its characters does, save for signs; without this, a long run would be read from each of its letters.
NAME_START = r"(?<![A-Za-z0-9])(?<=(?:^|[^A-Za-z0-9._%+-])[._%+-]{0,64})"
EMAIL = NAME_START + r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])"
PHONE = r"(?<![0-9A-Za-z])(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])"
CARD = r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])"
DATE = r"(?<![0-9A-Za-z.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9A-Za-z-])"
PERSONAL = "|".join([EMAIL, ADDRESS, PHONE, DATE, CARD])


def _digest(key: str, kind: str, other: str) -> str:
    """SQL for the round function: a keyed hash of the half that stays, in hexadecimal."""
    return f"sha2(concat_ws('|', '{key}', '{kind}', step, {other}), 256)"


def permuted_number(number: str, parts: tuple[int, int], key: str, kind: str) -> str:
    """SQL for a keyed permutation of the numbers from 0 to below the product of ``parts``."""
    high, low = parts

    def moved(half: str, other: str, size: int) -> str:
        drawn = f"CAST(conv(substr({_digest(key, kind, other)}, 1, 14), 16, 10) AS BIGINT)"
        return f"({half} + {drawn}) % {size}L"

    turn = (
        f"IF(step % 2 = 0, named_struct('high', {moved('at.high', 'at.low', high)}, 'low', at.low), "
        f"named_struct('high', at.high, 'low', {moved('at.low', 'at.high', low)}))"
    )
    start = f"named_struct('high', CAST({number} AS BIGINT) DIV {low}L, 'low', CAST({number} AS BIGINT) % {low}L)"
    return f"aggregate(sequence(1, {ROUNDS}), {start}, (at, step) -> {turn}, at -> at.high * {low}L + at.low)"


def permuted_text(text: str, key: str, kind: str) -> str:
    """SQL for a keyed permutation of all texts of one form: digits, small and capital letters stay what they are, the rest is fixed."""

    def moved(half: str, other: str) -> str:
        drawn = "CAST(conv(substr(hash, 4 * ((i + 1) % 16) + 1, 4), 16, 10) AS INT)"
        turn = " ".join(
            f"WHEN c BETWEEN '{first}' AND '{last}' THEN char({ord(first)} + (ascii(c) - {ord(first)} + {drawn}) % {ord(last) - ord(first) + 1})"
            for first, last in ("09", "az", "AZ")
        )
        turned = f"array_join(transform(split({half}, ''), (c, i) -> CASE {turn} ELSE c END), '')"
        return f"transform(array({_digest(key, kind, other)}), hash -> {turned})[0]"

    turn = (
        f"IF(step % 2 = 0, named_struct('left', {moved('at.left', 'at.right')}, 'right', at.right), "
        f"named_struct('left', at.left, 'right', {moved('at.right', 'at.left')}))"
    )
    half = f"length({text}) DIV 2"
    start = f"named_struct('left', substr({text}, 1, {half}), 'right', substr({text}, {half} + 1))"
    return f"aggregate(sequence(1, {ROUNDS}), {start}, (at, step) -> {turn}, at -> concat(at.left, at.right))"


def _in_place(value: str, digits: str) -> str:
    """SQL for ``value`` with its digits replaced in order by those of ``digits``, spaces and signs as they were."""
    c, before = f"substr({value}, i, 1)", f"length(regexp_replace(substr({value}, 1, i), '[^0-9]', ''))"
    written = f"transform(sequence(1, length({value})), i -> IF({c} BETWEEN '0' AND '9', substr(new, {before}, 1), {c}))"
    return f"transform(array({digits}), new -> array_join({written}, ''))[0]"


def _pseudonym(value: str, key: str) -> str:
    """SQL for the pseudonym of one match; what fails its kind's check stays as it is."""
    octets = f"split({value}, '[.]')"
    number = " + ".join(f"CAST({octets}[{i}] AS BIGINT) * {256 ** (3 - i)}L" for i in range(4))
    address = permuted_number(f"({number})", (65536, 65536), key, "address")
    address = f"transform(array({address}), n -> concat_ws('.', n DIV 16777216L, n DIV 65536L % 256L, n DIV 256L % 256L, n % 256L))[0]"
    digits = f"regexp_replace({value}, '[^0-9]', '')"
    # A card number's last digit checks the others, so it is found anew for the permuted ones.
    body = permuted_text(f"substr({digits}, 1, length({digits}) - 1)", key, "card")
    checked = f"transform(array({body}), n -> concat(n, filter(sequence(0, 9), d -> luhn_check(concat(n, d)))[0]))[0]"
    card = _in_place(value, checked)
    name = permuted_text(f"substring_index({value}, '@', 1)", key, "email")
    # With or without the country code, a phone number is the same.
    phone = _in_place(value, permuted_text(digits, key, "phone"))
    national = f"substr({value}, 3)"
    abroad = f"concat('+1', {_in_place(national, permuted_text(f'substr({digits}, 2)', key, 'phone'))})"
    phone = f"IF({value} LIKE '+1%', {abroad}, {phone})"
    cases = [
        f"WHEN {value} LIKE '%@%' THEN concat({name}, '@', substring_index({value}, '@', -1))",
        f"WHEN {value} RLIKE '^{ADDRESS}$' THEN IF(forall({octets}, o -> CAST(o AS INT) < 256), {address}, {value})",
    ]
    for form in ("yyyy-MM-dd", "dd.MM.yyyy"):
        day = f"datediff(try_to_date({value}, '{form}'), {FIRST_DAY})"
        moved = f"date_format(date_add({FIRST_DAY}, CAST({permuted_number(day, DATE_PARTS, key, 'date')} AS INT)), '{form}')"
        shape = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$" if form[0] == "y" else "^[0-9]{2}[.][0-9]{2}[.][0-9]{4}$"
        cases.append(f"WHEN {value} RLIKE '{shape}' THEN IF({day} BETWEEN 0 AND {DATE_PARTS[0] * DATE_PARTS[1] - 1}, {moved}, {value})")
    cases.append(f"WHEN {value} RLIKE '^{PHONE}$' THEN {phone}")
    cases.append(f"WHEN luhn_check({digits}) THEN {card}")
    return f"CASE {' '.join(cases)} ELSE {value} END".replace("\\", "\\\\")


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal numbers and dates in every text of ``docs`` (``doc_id``, ``text``) by pseudonyms.

    Payment cards (that pass their check digit), phone numbers, IPv4 addresses,
    dates from 1900 to 2099 and the names of e-mail addresses become others of
    the same form. ``key`` fixes the permutation, so that equal values have equal
    pseudonyms in all documents and different ones never meet. Numbers that fail
    the check of their kind stay.

    Returns ``doc_id``, ``text`` and ``n_replaced``. A null text stays null,
    repeated rows give repeated results, and other columns are ignored.
    """
    if not key or "'" in key or "\\" in key:
        raise ValueError("the key must be a text without quotes or backslashes")
    # A text that holds the dividing character is written without it while its matches are looked for.
    odd = F.contains("text", F.lit(MARK))
    escaped = F.replace(F.replace("text", F.lit(STAND_IN), F.lit(STAND_IN + "!")), F.lit(MARK), F.lit(STAND_IN + "?"))
    found = docs.select("doc_id", odd.alias("odd"), F.when(odd, escaped).otherwise(F.col("text")).alias("text"))
    found = found.withColumn("pieces", pieces("text", PERSONAL, ""))
    changed = f"transform(pieces, (x, i) -> IF(i % 3 = 1, {_pseudonym('x', key)}, x))"
    found = found.withColumn("changed", F.when(F.size("pieces") > 1, F.expr(changed)))
    text = F.coalesce(F.array_join("changed", ""), "text")
    restored = F.replace(F.replace(text, F.lit(STAND_IN + "?"), F.lit(MARK)), F.lit(STAND_IN + "!"), F.lit(STAND_IN))
    count = F.when(F.col("changed").isNull(), 0).otherwise(F.expr("size(filter(changed, (x, i) -> x != pieces[i]))"))
    return found.select("doc_id", F.when(F.col("odd"), restored).otherwise(text).alias("text"), count.cast("long").alias("n_replaced"))


def pseudonymised_documents(spark: SparkSession, folder: str, key: str = EXAMPLE_KEY) -> DataFrame:
    """Every document with its personal numbers and dates replaced by linked pseudonyms."""
    return pseudonymise(spark.read.parquet(f"{folder}/documents.parquet"), key)
