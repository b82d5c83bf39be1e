"""Places of regular-expression matches in a text, with SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two private-use characters, free of meaning in any text: the first parts the pieces, the second stands in for it
# where a text already holds it, so that all places stay the same.
MARK, STAND_IN = "\ue000", "\ue001"


def free_of_marks(text: str) -> Column:
    """The text with the dividing character replaced, if it is there at all; empty for a null text."""
    return F.when(F.contains(text, F.lit(MARK)), F.translate(text, MARK, STAND_IN)).otherwise(F.coalesce(text, F.lit("")))


def pieces(text: str, pattern: str, value: str = "$0") -> Column:
    """Array: text before the first match, the match, its ``value`` (a group), text before the second, and so on to the end."""
    return F.split(F.regexp_replace(text, F.lit(pattern), F.lit(f"{MARK}$0{MARK}{value}{MARK}")), MARK)


def spans(found: str, kind: str, rank: int, keep: str) -> Column:
    """Array of structs (start, rank, end, kind, value) for the matches in ``pieces`` that pass ``keep``.

    Places count code points from 0, the end exclusive. ``keep`` is a condition on
    ``hit`` (the match) and ``value``.
    """
    kept = keep.replace("hit", f"{found}[3 * i + 1]").replace("value", f"{found}[3 * i + 2]")
    start = f"at.place + length({found}[3 * i])"
    none = "CAST(array() AS array<struct<start: int, rank: int, end: int, kind: string, value: string>>)"
    span = (
        f"named_struct('start', {start}, 'rank', {rank}, 'end', {start} + length({found}[3 * i + 1]), "
        f"'kind', '{kind}', 'value', {found}[3 * i + 2])"
    )
    step = (
        f"named_struct('place', {start} + length({found}[3 * i + 1]), "
        f"'spans', IF({kept}, concat(at.spans, array({span})), at.spans))"
    )
    walk = f"aggregate(sequence(0, size({found}) DIV 3 - 1), named_struct('place', 0, 'spans', {none}), (at, i) -> {step}, at -> at.spans)"
    return F.expr(f"IF(size({found}) = 1, {none}, {walk})")
