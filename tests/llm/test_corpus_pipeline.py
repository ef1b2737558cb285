"""Stages of the corpus pipeline on small made-up texts."""

import numpy as np

import corpus_pipeline

from .test_corpus_jobs import frame, prose


def test_copies_of_short_texts_leave_no_scraps(spark):
    texts = ["\n".join(" ".join(prose(60 * n + i, 5)) for i in range(7)) for n in range(20)]
    docs = frame(spark, [(i, texts[i % 20]) for i in range(60)]).selectExpr("*", "length(text) n_chars")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert left == dict(enumerate(texts))


def test_texts_without_letters_go_when_no_language_is_labelled(spark):
    docs = frame(spark, [(1, "some words"), (2, "12 34"), (3, None), (4, "\u0441\u043b\u043e\u0432\u043e")])
    docs = docs.selectExpr("doc_id", "text", "cast(null as string) lang")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_texts_that_fit_no_labelled_language_go(spark):
    """Two made-up languages, and texts in letters that neither uses."""
    sounds = {"aa": "kalomina", "bb": "streptuz", None: "wyhgqjcf"}
    word = lambda rng, letters: "".join(rng.choice(list(letters), 5))
    rows = [(i, " ".join(word(np.random.default_rng(i * 50 + j), sounds[lang]) for j in range(30)), lang)
            for i in range(310) for lang in [None if i >= 300 else ("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert not left & set(range(300, 310)) and len(left) >= 297


def odd_documents(spark):
    """Nulls, empty and repeated rows, near copies, and further columns whose names the stages use inside."""
    texts = [" ".join(prose(800 + n, 60)) for n in range(8)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(20, texts[0] + " more"), (21, texts[1]), (3, texts[3]), (None, None), (30, None), (31, ""), (None, texts[7] + " end")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, place string, n_removed int, _place int, _language int, doc string"
    return texts, spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", 1, 2, 3, "y") for i, t in rows], schema)


def test_every_stage_takes_odd_rows_and_keeps_the_columns(spark, tmp_path):
    texts, docs = odd_documents(spark)
    spark.createDataFrame([(1, texts[5]), (2, "ka"), (3, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        if name != "packing":
            assert found.columns == docs.columns
            assert {tuple(r)[5:] for r in found.collect()} == {("x", 1, 2, 3, "y")}


def test_one_of_each_group_of_near_copies_stays(spark):
    texts, docs = odd_documents(spark)
    left = sorted(((r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()), key=str)
    assert left == sorted([*enumerate(texts[:7]), (None, texts[7] + " end"), (None, None), (30, None), (31, "")], key=str)


def test_documents_with_benchmark_items_go(spark, tmp_path):
    """A long item drops the document that holds it; a single common word drops none."""
    texts, docs = odd_documents(spark)
    bench = [(1, " ".join(texts[5].split()[10:40])), (2, texts[0].split()[4]), (3, None), (4, "")]
    spark.createDataFrame(bench, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert len(left) == docs.count() - 1 and 5 not in {r.doc_id for r in left}


def test_the_whole_pipeline_packs_what_is_left(spark, tmp_path):
    texts, docs = odd_documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, texts[5])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {0, 1, 2, 3, 4, 6, None} and {r.piece for r in packed} == {0}
