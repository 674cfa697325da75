"""The corpus pipeline on a small collection made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, found string, owner string, text_key string"
WORDS = {
    "en": "the ship sailed north while our teacher counted seventeen wooden boxes near a quiet harbour wall".split(),
    "de": "der schnelle Zug fährt heute über die große Brücke zwischen alten Häusern und grünen Wäldern durch".split(),
}


def prose(lang, lines=10):
    return "\n".join(" ".join(random.choices(WORDS[lang], k=8)) for _ in range(lines))


def test_each_stage_drops_what_it_should_and_nothing_else(spark, tmp_path):
    random.seed(11)
    texts = [prose(lang) for lang in ("en", "de") * 12]
    clean = list(range(len(texts)))
    items = [" ".join(random.choices(WORDS["en"], k=30)), None, ""]
    long = " ".join(prose("en") for _ in range(300))
    silent, copies = [None, "", " \n ", "12 34 !?"], [texts[3], texts[4].upper(), texts[3]]
    leaked = [f"{prose('en', 3)} {items[0]}"]
    every = [*texts, long, *silent, *copies, *leaked]
    clean.append(len(texts))
    rows = [(k, t, "en" if k % 2 == 0 else "de", None, len(t or ""), *["kept"] * 4) for k, t in enumerate(every)]
    rows += [rows[5], (None, prose("en"), None, None, None, *["kept"] * 4), (None,) * 9]
    folder = str(tmp_path)
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.written(stage(spark, left, folder), "stage")
        assert left.columns == docs.columns, name
        found = left.collect()
        assert {r[c] for r in found for c in ("row", "found", "owner", "text_key")} == {"kept"}, name
        assert {*clean, None} <= {r["doc_id"] for r in found}, name
    assert sorted(r["doc_id"] for r in found if r["doc_id"] is not None) == clean
    assert {r["lang"] for r in found if r["doc_id"] in clean[:-1:2]} == {"en"}

    distinct = dict(corpus_pipeline.STAGES)["near duplicates"](spark, docs, folder)
    # Texts 29 to 31 are copies; 25 to 27 have no words.
    assert {r["doc_id"] for r in distinct.collect()} == {*range(len(every)), None} - {26, 27, 29, 30, 31}

    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {*clean, None}
    for stage in dict(corpus_pipeline.STAGES).values():
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_documents_without_any_label_are_kept(spark):
    rows = [(1, "Good morning", None), (2, "12 34 !?", None), (3, None, None), (4, "καλημέρα", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[3]]
