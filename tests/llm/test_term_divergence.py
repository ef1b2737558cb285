"""Source divergence against counts and sums in plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np

from wattline.llm import term_divergence

WORDS = ["Alpha", "beta", "gämma", "ÉTÉ", "été", "delta's", "x9y", "中文", "end.", "Beta"]
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    result = set()
    for lang in {k[0] for k in counts}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = [s for a, s in counts if a == lang]

        def shares(count: Counter) -> dict:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            parts = {"pair": [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode(), o) for o in sources if o != s],
                     "term": [(whole[t] - own[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]}
            for part, found in parts.items():
                ranked = list(enumerate(sorted(found), 1))[:top if part == "term" else None]
                result |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in ranked}
    return result


def test_equals_plain_python(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(300):
        lang, source = [("en", "a"), ("en", "b"), ("en", "é"), (None, "a"), ("de", None), ("de", "z")][i % 6]
        rows.append((lang, source, " ".join(rng.choice(WORDS[:5 + i % 6], rng.integers(0, 12)))))
    rows += [("en", "empty", None), ("en", "empty", "12 34"), ("alone", "x", "word"), ("two", "x", ""), ("two", "y", "rare"), *[rows[0]] * 40]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, value int, term string").repartition(3)
    for top in (50, 2):
        found = [tuple(r) for r in term_divergence.source_divergence(docs, top=top).collect()]
        assert len(found) == len(set(found)) and set(found) == plain(rows, 30, top)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert term_divergence.source_divergence(docs).count() == 0


def test_shares_of_very_large_counts_are_exact(spark):
    row = spark.sql("select 3000000000000 n, 9000000000000000 total, 7000000 terms").select(term_divergence._share("n", "total")).first()
    assert row[0] == 1 + 10 ** 9 * (3 * 10 ** 12 + 5) // (9 * 10 ** 15 + 5 * 7 * 10 ** 6)
