"""The corpus pipeline from end to end, on documents and labels made up for the test."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _write(spark, folder, texts, toxic):
    rows = [(i, text, "en", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(len(texts))], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_take_effect_in_turn(spark, tmp_path):
    """Short texts and copies go, the rest is packed once and in full."""
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(5))
    texts = [" ".join(word() for _ in range(120)) for _ in range(60)]
    texts += ["too short", None, "", texts[0], texts[1].upper()]
    packed = corpus_pipeline.run(spark, _write(spark, tmp_path, texts, set())).collect()
    assert {r.doc_id for r in packed} == set(range(60))
    ends = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 2048


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(spark, tmp_path, [], set())).count() == 0
