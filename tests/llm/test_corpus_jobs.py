"""Corpus jobs on small made-up texts, against plain Python versions."""

import hashlib
import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wattline.llm import (decontamination, exact_dedup, language_id, line_dedup, lm_scoring, near_dedup, packing, pii, secrets,
                          token_counts)
from wattline.llm.components import connected_components
from wattline.llm.tokens import WordTokenizer

SCHEMA = "doc_id long, text string, lang string, source string, row int, place string"
SYLLABLES = ["ka", "ro", "mi", "tel", "sun", "par", "vo", "lin", "dra", "qu", "bes", "nor"]


def prose(seed: int, words: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(SYLLABLES, rng.integers(1, 5))) for _ in range(words)]


def frame(spark, texts):
    """Rows with extra columns whose names the jobs use inside, too."""
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", 1, "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows, ids and texts."""
    long = " ".join(prose(1, 6000))
    return frame(spark, [(1, None), (2, ""), (3, long), (3, long), (None, "Same text here."), (5, "same TEXT here."),
                         (5, "other"), (6, " \n\n "), (7, "12 34"), (None, None)])


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_job_takes_odd_rows_and_empty_tables(spark, odd, vocabulary, scratch_folder):
    bench = spark.createDataFrame([(1, None), (2, ""), (3, "tiny")], "item_id long, text string")
    jobs = [lambda d: secrets.find_secrets(d, owner="source"), pii.find_personal_data, near_dedup.near_duplicates,
            line_dedup.remove_repeated_lines, exact_dedup.mark_duplicates, lm_scoring.score_documents,
            lambda d: token_counts.count_tokens(d, scratch_folder, vocabulary),
            lambda d: language_id.predict_languages(d, language_id.fit_languages(d))]
    for job in jobs:
        assert job(odd).count() == odd.count()
        assert job(odd.limit(0)).count() == 0
    assert decontamination.find_leaks(odd, bench).count() == 0
    assert packing.pack_sequences(odd.limit(0), vocabulary).count() == 0


@pytest.fixture(scope="module")
def scratch_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("counts"))


def test_word_tokenizer_equals_the_library(vocabulary):
    texts = ["", None, "<|endoftext|>x a", "It's we'll THE’s İstanbul ΣΑΣ. é x\x85q", "12,5 foo.., bar... .,baz", " lead trail \n"]
    encoder = WordTokenizer(vocabulary)
    bounds, ids = encoder.ids(pa.array(texts))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_counts_come_from_the_store_on_a_second_run(spark, vocabulary, tmp_path):
    docs, cache = frame(spark, [(1, "one two"), (2, "one  two"), (3, "three")]), str(tmp_path / "counts")
    first = token_counts.count_tokens(docs, cache, vocabulary).collect()
    assert spark.read.parquet(cache).count() == 2
    assert sorted(token_counts.count_tokens(docs, cache, vocabulary).collect()) == sorted(first)
    assert spark.read.parquet(cache).count() == 2


def test_packing_round_trip(spark, vocabulary):
    docs = [(i, " ".join(prose(i, 10 + 37 * i % 400))) for i in range(60)] + [(60, None), (61, " ".join(prose(99, 900)))]
    limit = 256
    pieces = packing.pack_sequences(frame(spark, docs), vocabulary, limit=limit).collect()
    encoder, total = WordTokenizer(vocabulary), 0
    ids = {i: [*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in docs}
    sequences = {}
    for p in pieces:
        part = ids[p.doc_id][p.start:p.start + p.length]
        assert len(part) == p.length and zlib.crc32(np.array(part, "<u4").tobytes()) == p.ids_crc32
        assert p.start == p.piece * limit
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        total += p.length
    assert total == sum(map(len, ids.values()))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= limit
    assert len(sequences) <= 1.05 * total / limit + 2


def test_exact_duplicates(spark):
    texts = [(i, "Common") for i in range(40)] + [(50, "COMMON"), (51, "Ä"), (52, "ä"), (53, None), (54, "")]
    got = {r.doc_id: r for r in exact_dedup.mark_duplicates(frame(spark, texts), counters=2).collect()}
    assert got[3].keep_id == 50 and got[3].group_size == 41 and not got[3].kept and got[50].kept
    assert got[51].kept and got[52].kept and got[53].keep_id == 54
    assert got[3].text_sha256 == hashlib.sha256(b"common").hexdigest()


def test_near_duplicates_equal_brute_force(spark):
    texts = []
    for base in range(6):
        words = prose(base, 150)
        for copy in range(8):
            changed = list(words)
            for at in np.random.default_rng(base * 100 + copy).choice(150, copy, replace=False):
                changed[at] = "changed"
            texts.append((len(texts), " ".join(changed)))
    sets = {i: {tuple(w[j:j + 5]) for j in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in texts)}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if group[a] != group[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    for block in (1_500, 5):
        found = near_dedup.near_duplicates(frame(spark, texts), block=block).collect()
        assert {r.doc_id: r.class_id for r in found} == group
        assert sum(r.kept for r in found) == len(set(group.values()))


def test_signatures_estimate_probability_jaccard():
    shingles = np.random.default_rng(5).integers(0, 2 ** 64, 300, dtype=np.uint64)
    a = near_dedup.signature(shingles[:200], np.ones(200), 4096)
    b = near_dedup.signature(shingles[100:], np.ones(200), 4096)
    assert abs(np.mean(a == b) - 1 / 3) < 0.04


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_repeated_lines_go_and_the_first_stay(spark):
    passage = [" ".join(prose(500 + i, 8)) for i in range(30)]
    docs = [(i, "\n".join([f"own {i} start", *passage, f"own {i} end"])) for i in range(4)] + [(9, "alone\nand short")]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(frame(spark, docs)).collect()}
    assert got[0].text == docs[0][1] and got[9].text == docs[4][1]
    for i in (1, 2, 3):
        assert got[i].n_removed > 0 and len(got[i].text) < len(docs[i][1]) / 2
        assert got[i].text.startswith(f"own {i} start") and got[i].text.endswith(f"own {i} end")


def test_repeated_passages_go_whatever_their_lines(spark):
    """Texts of their own around one passage of 60 words, in 1, 2, 3 and 6 lines."""
    for lines in (1, 2, 3, 6):
        docs, passages = [], []
        for n in range(12):
            words = prose(700 + n, 60)
            passages.append("\n".join(" ".join(words[i:i + 60 // lines]) for i in range(0, 60, 60 // lines)))
            docs += [(2 * n + i, "\n".join([" ".join(prose(1000 + 2 * n + i, 20)), passages[n], f"own end {n} {i}"])) for i in (0, 1)]
        got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(frame(spark, docs)).collect()}
        for i, text in docs:
            assert got[i].text == (text if i % 2 == 0 else text.replace(passages[i // 2] + "\n", ""))
            assert got[i].n_removed == (lines if i % 2 else 0)


def test_a_line_repeated_in_one_text_stays_once(spark):
    line, short = " ".join(prose(41, 60)), " ".join(prose(42, 5))
    text = "\n".join(["start", line, line, "middle", line, *[short] * 20, "end"])
    got = line_dedup.remove_repeated_lines(frame(spark, [(1, text)])).first()
    assert got.text == f"start\n{line}\nmiddle\n{short}\nend"


def test_leaks_with_changed_words(spark):
    item, words = prose(7, 40), prose(8, 300)
    changed = item[:10] + ["other"] + item[11:30] + item[31:]
    docs = frame(spark, [(1, " ".join(words + item + words)), (2, " ".join(words + changed).upper() + "."), (3, " ".join(words)),
                         (4, " ".join(words + item[:20]))])
    bench = spark.createDataFrame([(11, " ".join(item)), (12, " ".join(prose(9, 30)))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, bench).collect()}
    assert {k: r.distance for k, r in got.items()} == {(1, 11): 0, (2, 11): 2} and got[1, 11].first_word == 300


def test_myers_equals_dynamic_programming():
    rng = np.random.default_rng(3)
    for _ in range(60):
        pattern, text = rng.integers(0, 4, rng.integers(1, 90)), rng.integers(0, 4, rng.integers(0, 120))
        row = np.arange(len(pattern) + 1)
        best = row[-1]
        for x in text:
            new = [0]
            for i, p in enumerate(pattern):
                new.append(min(row[i] + (p != x), row[i + 1] + 1, new[i] + 1))
            row, best = new, min(best, new[-1])
        assert decontamination.myers_distance(pattern, text)[0] == best


def digest(found) -> str:
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found)).encode()).hexdigest()


def test_key_in_many_repositories_of_one_owner_is_an_example(spark):
    # Both keys are made up for the test.
    example, live = "Zk3vQ9pLm2Xw8RtB5nYc7Hd", "Qw7nB2xKd9Lp4VtR6mZc1Js"
    docs = frame(spark, [(i, f"see {example} here" + (f" and {live} there" if i == 0 else "")) for i in range(5)]).withColumn("source", F.lit("one owner"))
    got = {r.doc_id: r for r in secrets.find_secrets(docs, copied_repositories=5).collect()}
    assert (got[0].n_live, got[0].n_copied, got[0].n_repositories) == (1, 1, 5)
    start = len(f"see {example} here and ")
    assert got[0].spans == f"opaque:{start}:{start + len(live)}" and got[1].spans == ""
    below = {r.doc_id: r for r in secrets.find_secrets(docs, copied_repositories=6).collect()}
    assert (below[0].n_live, below[0].n_copied, below[1].n_live) == (2, 0, 1)


def test_secret_spans_and_ownership(spark):
    """The credentials are made up for this test."""
    live, example = "Zk9" * 8 + "q", "Ab3" * 8 + "x"
    texts = [(1, f"\U0001f600 token = 'abc-def' secret=token: abcdefgh AKIA{'A1' * 8} {'0af' * 9}"), (2, f"see {live} now"),
             *[(i, f"as in {example} here") for i in (3, 4, 5)]]
    got = {r.doc_id: r for r in secrets.find_secrets(frame(spark, texts)).collect()}
    text, found = texts[0][1], []
    for m in re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, "assign", m.end()))
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    assert got[1].base_sha256 == digest(found) and (got[1].n_assign, got[1].n_access, got[1].n_hex) == (1, 1, 1)
    assert got[2].spans == "opaque:4:29" and got[3].spans == "" and got[3].n_copied == 1


def luhn(number: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def strict_personal_data(text: str) -> list[tuple]:
    """Matches of the strict formats by Python's ``re``; those that fail their check go."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, right) in enumerate(kinds) for m in re.finditer(pattern, text) if right(m)]


def test_personal_data_spans(spark):
    """The addresses and numbers are made up for this test."""
    texts = [(1, "\U0001f600 a@b.c%d@e.f mail 1.2.3.4 or 256.1.1.1, 4242 4242-4242 4242 and +1 (663) 555-6869."), (2, "no data 12"),
             (3, "key: 4242424242424242@x.com and 1.2.3.4@example.org, +4242424242424242."), (4, "+1.2.3.4567890 4242-4242-4242-4242@a.b 10.0.0.1.9")]
    got = {r.doc_id: r for r in pii.find_personal_data(frame(spark, texts)).collect()}
    for i, text in texts:
        found = strict_personal_data(text)
        assert got[i].base_sha256 == digest(found), (got[i].spans, sorted(found))
        assert [got[i][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(x[1] == r for x in found) for r in range(4)]
    assert got[3].spans.startswith("email:5:27,card:5:21,") and got[2].spans == ""


def test_personal_data_is_learned_from_every_example(spark, monkeypatch):
    # Made up for the test: 100 texts with 150 addresses and 150 versions each.
    texts = [(i, " ".join(f"user{i}x{j}@mail.example {i}.{j}.7" for j in range(150))) for i in range(100)]
    learned = []

    def fit(self, rows):
        learned.append(rows.count())
        raise InterruptedError
    monkeypatch.setattr(pii.GBTClassifier, "fit", fit)
    with pytest.raises(InterruptedError):
        pii.find_personal_data(frame(spark, texts))
    assert learned[0] > 0.7 * 100 * 300


def test_common_loose_forms_of_personal_data_are_added(spark):
    """The addresses and numbers are made up for this test."""
    texts, loose = [], {}
    for i in range(400):
        a, b, c = prose(3000 + i, 3)
        n = np.random.default_rng(i).integers(200, 999, 3)
        phone = f"({n[0]}) {n[1]}-{n[2]}7"
        if i % 2:
            loose[i] = (f"{a} [at] {b} [dot] com", phone)
            texts.append((i, f"{c} {loose[i][0]} or {phone} {c}"))
        else:
            texts.append((i, f"{c} {a}@{b}.com or +1 {phone} {c} on 2024-0{1 + i % 9}-11 {c} key f{n[0]}{n[1]}{n[2]}c"))
    got = {r.doc_id: r.spans for r in pii.find_personal_data(frame(spark, texts)).collect()}
    for i, text in texts:
        places = [(k, text.index(x), text.index(x) + len(x)) for k, x in zip(("address", "number"), loose.get(i, ()))]
        assert all(f"{k}:{a}:{b}" in got[i] for k, a, b in places), (text, got[i])
        assert i in loose or ("number" not in got[i] and "address" not in got[i])


def test_language_model_scores_equal_plain_counts(spark):
    texts = [(i, " ".join(np.random.default_rng(i).choice(SYLLABLES, 5 * i))) for i in range(40)] + [(40, None), (3, "Ka, ro!")]
    words = [[w.strip(",!").lower() for w in (t or "").split()] for _, t in texts]
    single = Counter(w for text in words for w in text)
    double = Counter(pair for text in words for pair in zip(text, text[1:]))
    total, want = sum(single.values()), []
    for (i, _), text in zip(texts, words):
        logs = [np.log(double[a, b] / single[a]) if double[a, b] >= 2 else np.log(0.4 * single[b] / total)
                for a, b in zip([None, *text], text)]
        want.append((i, float(np.mean(logs)) if logs else 0.0))
    for size in (16_000_000, 500):
        got = lm_scoring.score_documents(frame(spark, texts).repartition(3), partition_bytes=size).collect()
        assert np.allclose(sorted((r.doc_id, r.mean_log_score or 0.0) for r in got), sorted(want))


def test_language_model_reaches_held_out_accuracy(spark):
    sounds = {"aa": "kalomina", "bb": "streptuz", "cc": "wyhgqjie"}
    rows = [(i, " ".join("".join(np.random.default_rng(i * 50 + j).choice(list(s), 5)) for j in range(30)), lang)
            for i in range(240) for lang, s in [sorted(sounds.items())[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 180"))
    found = language_id.predict_languages(docs.where("doc_id >= 180"), model)
    assert found.where(F.col("lang") == F.col("lang_pred")).count() >= 58
    assert (model.weights == 0).mean() > 0.5


def test_languages_are_learned_from_every_labelled_text(spark):
    # Made up for the test: more texts than five shards take, and a rare language.
    rows = spark.range(10_000).selectExpr("concat('text ', id) as text", "if(id % 1000 = 0, 'xx', 'en') as lang")
    dealt, shards = language_id.deal_to_shards(rows, {"en": 9_990, "xx": 10})
    assert shards == 5 and dealt.select("text").distinct().count() == 10_000
    assert sorted(map(tuple, dealt.where("lang = 'xx'").groupBy("shard").count().collect())) == [(i, 10) for i in range(5)]


def test_languages_of_many_texts_take_little_memory():
    # Made up for the test: 9 MB of text, and weights without meaning.
    texts = pa.array([" ".join(prose(i, 400)) for i in range(30)] * 100)
    rng = np.random.default_rng(0)
    model = language_id.LanguageModel(["aa", "bb", "cc"], rng.random(language_id.DIMENSIONS), rng.random((language_id.DIMENSIONS, 3)), 1.0)
    tracemalloc.start()
    found = language_id._chances(texts, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == len(texts) and np.allclose(found[:30], found[-30:])
    assert peak < 50_000_000
