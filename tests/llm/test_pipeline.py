"""The pipeline from documents to packed sequences, on a table that the test builds."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from shardfit.llm.storage import Workspace
from tests.llm.conftest import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect(spark, tmp_path):
    texts = [prose(i, 240) for i in range(40)]
    footer = "this made-up notice stands below many pages of the site"
    texts = [f"{t}\n{footer}" if i < 10 else t for i, t in enumerate(texts)]
    # A near copy with other line breaks, so that no line repeats; and documents that the quality rules reject.
    texts += [texts[20].replace("\n", " "), "too short", None, "same words again " * 50]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")

    work, docs, kept = Workspace(spark), spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = work.save(stage(spark, docs, str(tmp_path)))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good, lines, single, mixed = kept
    assert set(good) == set(range(41))
    assert set(lines) == set(good) and [i for i, t in lines.items() if footer in t] == [0]
    assert set(single) == set(range(40))
    assert set(mixed) <= set(single) and docs.count() > 40

    places = defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(tmp_path)).collect():
        assert piece.doc_id in mixed
        places[piece.sequence_id].append((piece.offset, piece.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
