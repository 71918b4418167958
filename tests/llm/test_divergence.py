"""Source divergence against plain sums over every term."""

import random
import re
from collections import Counter

from tessera.llm import divergence


def expected(rows, top):
    found = []
    rows = [tuple(x or "" for x in r) for r in rows]
    for lang in {r[0] for r in rows}:
        groups, documents = {}, Counter()
        for _, source, text in (r for r in rows if r[0] == lang):
            terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
            groups.setdefault(source, Counter()).update(terms)
            documents.update(set(terms))
        kept = {t for t, n in documents.items() if n >= 3}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))

        def far(p, q):
            return (p - q) ** 2 // q

        for s in groups:
            pairs = [(-sum(far(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-far(p[s][t], q[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(items, 1)]
    return sorted(found)


def test_equals_plain_sums(spark):
    pick = random.Random(6)
    words = [f"{a}{b}" for a in ("Th", "é", "Ö", "wor") for b in "abcdefghij"]
    rows = [(pick.choice(["en", "fr", None]), pick.choice(["a", "b", "c", "É", None]),
             pick.choice([" ", "1", "-", "\x00"]).join(pick.choices(words[:pick.randint(3, 40)], k=pick.randint(0, 60)))) for _ in range(90)]
    rows += [("en", "silent", None), ("en", "silent", ""), ("xx", "a", "only here"), ("xx", "b", None), ("yy", "a", "x" * 90_000)]
    rows += rows[:2]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "lang string, source string, text string, term int").repartition(4)
    got = sorted(tuple(r) for r in divergence.source_divergence(docs, top=20).collect())
    assert got == expected(rows, 20) and len(got) > 100
    assert divergence.source_divergence(docs.limit(0)).count() == 0
