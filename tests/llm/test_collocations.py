"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm import collocations


def expected(rows, least, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    found = []
    for lang, of in counts.items():
        frequent = {p: n for p, n in of.items() if n >= least and len(p) > 1}
        inside = {p[i:j] for p, n in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and of[p[i:j]] == n}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_equals_a_plain_count(spark):
    pick = random.Random(4)
    words = ["New", "york", "city", "of", "a\x00b", "é", "Ä", "the", "x" * 3000]
    texts = [None, "", " \t ", "...", "new york city, " * 40, "a" * 100_000, "of the " * 300]
    texts += ["".join(w + pick.choice([" ", " ", "  ", "\t", ", ", "\n"]) for w in pick.choices(words, k=60)) for _ in range(60)]
    rows = [(pick.choice(["en", "fr", None]), t) for t in texts]
    rows += rows[4:6]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    for least, top in ((8, 1000), (30, 5)):
        got = sorted(tuple(r) for r in collocations.collocations(docs, least=least, top=top).collect())
        assert got == expected(rows, least, top) and len(got) >= 8
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_association_is_exact_beyond_64_bits(spark):
    rows = [(10**13 + 7, 10**14 + 3, 10**13 + 9, 10**13 + 11), (100, 10**15, 100, 100)]
    table = spark.createDataFrame(rows, "a long, n long, l long, r long")
    score = collocations.association(*[F.col(c) for c in "anlr"])
    assert [r[0] for r in table.select(score).collect()] == [1000 * a * n // (left * right) for a, n, left, right in rows]
