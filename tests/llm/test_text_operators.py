"""Text operators against plain-Python versions on small tables with odd rows."""

import hashlib
import random
import re

import pytest

from tessera.llm import contamination, credentials, fingerprints, mixing, personal, substrings, toxicity
from tessera.llm.fingerprints import BKTree
from tessera.llm.spans import span_list

PLAIN = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = ["Alpha", "béta", "gamma,", "delta", "eps", "\x00zeta", "eta.", "theta"]
    passage = " ".join(pick.choices(words, k=40))
    made = [None, "", "  \t\n", "one", passage, passage, "intro " + passage + "\nend", passage[:120]]
    made += [" ".join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(30)]
    return made + ["x" * 300_000, " ".join(pick.choices(words, k=30_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "b" if i % 3 else None, "clash") for i, t in enumerate(texts)]
    rows += [rows[4], (None, "no id " + rows[4][1], "a", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string").repartition(3)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_windows_of_different_words_never_match(spark):
    # Long words that differ only in their order of letters.
    first, second = "ab" * 512, "ba" * 512
    rest = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"{first} {rest}"), (2, f"{second} {rest}")], "doc_id long, text string")
    assert [r.n_removed for r in substrings.remove_repeats(docs).collect()] == [0, 0]
    items = spark.createDataFrame([(9, first)], "item_id long, text string")
    assert {r.doc_id: r.n_hit for r in contamination.find_contamination(docs, items).collect()} == {1: 1, 2: 0}


def test_repeated_windows_are_removed(docs):
    rows = [(r.doc_id, re.findall(PLAIN, r.text or "")) for r in docs.collect()]
    rank = {None: 1 << 62}
    lowest = {}
    for i, words in rows:
        for k in range(len(words) - 12):
            window = tuple(words[k:k + 13])
            lowest[window] = min(lowest.get(window, 1 << 62), rank.get(i, i))
    expected = []
    for i, words in rows:
        gone = {j for k in range(len(words) - 12) if lowest[tuple(words[k:k + 13])] < rank.get(i, i)
                for j in range(k, k + 13)}
        expected.append((str(i), len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    got = [(str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in substrings.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(expected)
    assert sum(r[2] for r in got) > 100


def test_windows_that_share_a_hash_are_told_apart_by_their_words(docs):
    # With 6 bits nearly all windows collide.
    short = docs.where("text is null or length(text) < 2000")
    expected = sorted(map(str, substrings.remove_repeats(short).collect()))
    assert sorted(map(str, substrings.remove_repeats(short, hash_bits=6).collect())) == expected


def test_passage_repeated_in_one_document_goes_everywhere(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, passage), (2, f"{passage} a {passage} b {passage}"), (3, f"{passage} c {passage}")]
    # Two partitions, so the first document is in a slice of its own.
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.kept) for r in substrings.remove_repeats(docs).collect()}
    assert got == {1: (0, passage), 2: (60, "a b"), 3: (40, "c")}


def test_near_duplicate_groups_lose_no_link(docs):
    got = fingerprints.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    groups = list(range(len(got)))
    prints = [r.fingerprint & (1 << 64) - 1 for r in got]
    for a in range(len(got)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                old, new = groups[a], groups[b]
                groups = [new if g == old else g for g in groups]
    for g in set(groups):
        members = [r for r, of in zip(got, groups) if of == g]
        ids = [r.doc_id for r in members if r.doc_id is not None]
        assert {r.component_id for r in members} == {min(ids) if ids else None}


def test_large_shards_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "SHARD_LIMIT", 30)
    pick = random.Random(1)
    near = {fingerprints.signed((0xF0F0 << 48) ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64))) for _ in range(60)}
    table = spark.createDataFrame([(v,) for v in near], "fingerprint long")
    found = {frozenset((r.hi, r.lo)) for r in fingerprints.links(table, 3).collect()}
    reach, grown = {min(near)}, True
    while grown:
        more = {v for pair in found if pair & reach for v in pair}
        grown, reach = not more <= reach, reach | more
    expected, grown = {min(near)}, True
    while grown:
        more = {v for v in near if any(((v ^ w) & (1 << 64) - 1).bit_count() <= 3 for w in expected)}
        grown, expected = not more <= expected, expected | more
    assert reach == expected and len(expected) > 10


def test_shard_reached_by_two_cuts_holds_a_fingerprint_once(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "SHARD_LIMIT", 20)
    pick = random.Random(5)
    bits = pick.sample(range(64), 10)
    values = {fingerprints.signed(sum(1 << b for b in bits if pick.random() < 0.5)) for _ in range(100)}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    shards = [tuple(r) for r in fingerprints._shards(table, 3).collect()]
    assert len(shards) == len(set(shards))
    tree = BKTree()
    for v in (1, 2, 3, 1, 2):
        tree.add(v)
    assert sorted(tree.within(1, 3)) == [1, 2, 3]


def test_tree_finds_all_within_radius():
    pick = random.Random(2)
    values = {pick.getrandbits(12) for _ in range(300)}
    tree = BKTree()
    for v in values:
        tree.add(v)
    assert sorted(tree.within(77, 2)) == sorted(v for v in values if (v ^ 77).bit_count() <= 2)


def test_benchmark_phrases(spark, docs, texts):
    items = spark.createDataFrame(
        [(1, texts[4][30:150]), (2, "Theta  eta"), (3, None), (4, "..."), (None, texts[8]), (5, "never seen")],
        "item_id long, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for r in items.collect():
        words = re.findall(pattern, lowered(r.text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(r.item_id)
    expected = []
    for r in docs.collect():
        words, hit, found = re.findall(pattern, lowered(r.text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(words[k:k + size])]
        expected.append((str(r.doc_id), len(words), len(hit), sorted(found - {None})))
    got = [(str(r.doc_id), r.n_words, r.n_hit, sorted(r.item_ids))
           for r in contamination.find_contamination(docs, items).collect()]
    assert sorted(got) == sorted(expected)
    clean = contamination.without_benchmark(docs, items)
    assert clean.columns == docs.columns and clean.count() == sum(not r[2] for r in expected)


def test_proximity_match(spark):
    docs = spark.createDataFrame([(1, "red green blue grey"), (2, "red blue green grey"), (3, "grey red")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(9, "red green blue grey")], "item_id long, text string")
    for slop, found in ((0, {1}), (1, {1, 2})):
        rows = contamination.find_contamination(docs, items, slop=slop).collect()
        assert {r.doc_id for r in rows if r.item_ids} == found
    rows = contamination.find_contamination(docs, items, near=1).collect()
    assert {r.doc_id for r in rows if r.item_ids} == {1} and {r.doc_id for r in rows if r.near_ids} == {1, 2}


def test_secrets_follow_constants():
    # Credentials made up for the test.
    text = 'K = "Zx9-Qw8-Rt7-Yu6"\nname = "Zx9-Qw8-Rt7-Yu7"\nclient.auth_token = K\nPASSWORD: abcdefgh1234\ntoken=short'
    found = [(kind, text[a:b]) for a, b, kind in credentials.find_secrets(text)]
    assert ("literal", "Zx9-Qw8-Rt7-Yu6") in found and ("assign", "PASSWORD: abcdefgh1234") in found
    assert len(found) == 2
    assert credentials.find_secrets(None) == credentials.find_secrets("") == []
    # A rule of signs as long as a large document is read in one pass.
    assert credentials.find_secrets("Title " + "=" * 1_000_000) == []


def test_long_names_and_replaced_constants():
    # Credentials made up for the test.
    text = f'password.{"part." * 60}value = "Zx9-Qw8-Rt7-Yu6"'
    assert [text[a:b] for a, b, _ in credentials.find_secrets(text)] == ["Zx9-Qw8-Rt7-Yu6"]
    assert credentials.find_secrets('K = "public-id-1234x"\nK = load(x)\nauth_token = K\n') == []
    # A long run of letters before a sign is read once.
    assert credentials.find_secrets("z" * 1_000_000 + "=" + "y-" * 500_000 + ":") == []


def test_secrets_in_configuration_syntax():
    # Credentials made up for the test.
    text = ("AWS_SECRET_ACCESS_KEY=wJx7Qk2mFEMI/K7MDENG\ndb_pwd: Xk29-fjs8Qm41\nauth=Qm41+Xk29/fjs8; x=1\n"
            "dsn = 'host=db;pwd=Zx9-Qw8-Rt7-Yu6'\nauth_key = load_key(name)\nprivate_key = self.private_key\n")
    found = [text[a:b] for a, b, kind in credentials.find_secrets(text) if kind == "literal"]
    assert found == ["wJx7Qk2mFEMI/K7MDENG", "Xk29-fjs8Qm41", "Qm41+Xk29/fjs8", "Zx9-Qw8-Rt7-Yu6"]
    # Assignments without a blank between them are read in one pass.
    assert len(credentials.find_secrets("a=" * 100_000 + " auth=" + "Xk29fj=" * 100_000)) == 1


def test_long_literals_and_key_blocks_are_secrets():
    # Keys made up for the test.
    store = "Qm41+Xk29/fjs8" * 1000
    block = "-----BEGIN PRIVATE KEY-----\\nQm41+Xk29/fjs8==\\n-----END PRIVATE KEY-----"
    text = f'signing_key = "{store}"\n{{"private_key": "{block}\\n"}}\n' + block.replace("\\n", "\n")
    found = [text[a:b] for a, b, kind in credentials.find_secrets(text) if kind == "literal"]
    assert found == [store, block, block.replace("\\n", "\n")]


def test_redaction_keeps_rows_and_columns(spark):
    # Credentials made up for the test.
    rows = [(1, 'a token = "0123456789abcdef0123" z', 5), (2, None, 6), (3, "plain", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind int")
    got = {r.doc_id: (r.text, r.kind) for r in credentials.redact_secrets(docs).collect()}
    assert got == {1: ('a [SECRET]" z', 5), 2: (None, 6), 3: ("plain", 7)}


def test_personal_data(spark):
    # Addresses and numbers made up for the test; only checksums are real.
    text = ("Mail ä.b@x.example.org, card 4111 1111 1111 1111 or 4111 1111 1111 1112, host 10.0.0.256 10.0.0.25, "
            "call +1 (555) 010-9999. IBAN GB82WEST12345698765432, GB83WEST12345698765432. 123-45-6789 ")
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1" * 100_000)], "doc_id long, text string")
    found = personal.find_personal_data(docs)
    got = {r.doc_id: [(s.kind, (text)[s.start:s.end]) for s in r.spans] for r in found.collect()}
    assert got[2] == got[3] == got[4] == []
    assert got[1] == [("email", ".b@x.example.org"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.25"),
                      ("phone", "+1 (555) 010-9999"), ("iban", "GB82WEST12345698765432")]
    assert found.select(span_list(found.spans).alias("s")).where("s like 'email:6:%'").count() == 1


def test_personal_data_at_every_place(spark):
    # Addresses and numbers made up for the test; only checksums are real.
    pick = random.Random(7)
    parts = ["a.b@x.org", "@", "10.0.0.25", "300.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999",
             "+12", "x", "é", "  ", "\n", "7" * 25, "5500005555555559"]
    texts = ["".join(pick.choice(parts) + pick.choice(["", " ", ", "]) for _ in range(pick.choice([3, 30, 400]))) for _ in range(120)]
    texts.append("a.b@x.org " * 40_000)

    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    def digits(text):
        return re.sub("[^0-9]", "", text)

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    expected = {i: [(name, m.start(), m.end()) for name, pattern, valid in kinds for m in re.finditer(pattern, text) if valid(m[0])]
                for i, text in enumerate(texts)}
    found = personal.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    names = [k[0] for k in kinds]
    assert {r.doc_id: sorted((s.kind, s.start, s.end) for s in r.spans if s.kind in names) for r in found} == {
        i: sorted(spans) for i, spans in expected.items()}
    printed = spark.createDataFrame([(1, "IBAN GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32")], "doc_id long, text string")
    assert [(s.kind, s.start, s.end) for s in personal.find_personal_data(printed).first().spans] == [("iban", 5, 32)]


def test_mix_follows_targets(spark):
    rows = [(i, "w " * (i % 50), f"s{i % 3}" if i % 10 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, source string")
    first, again = [mixing.mix(d, [3.0, 1.0, 2.0], 1.5).collect() for d in (docs, docs.repartition(5))]
    assert sorted(map(str, first)) == sorted(map(str, again)) and len(first) == 3002
    assert all(r.taken <= 2 * r["size"] for r in first)
    taken = {}
    for r in first:
        taken[(r.source_size, r.target)] = taken.get((r.source_size, r.target), 0) + r.taken
    assert all(abs(t - target) <= 3 * mixing.BLOCK_WORDS for (_, target), t in taken.items())


def test_mix_targets_stop_at_twice_the_size():
    assert mixing.targets([("a", 100), ("b", 100), ("c", 1000)], [3, 1, 2], 1.5) == [200.0, 200.0, 1400.0]
    assert mixing.targets([], [1], 1.5) == []


def test_toxicity_on_held_out_documents(spark):
    pick = random.Random(3)
    plain, bad = [f"word{i}" for i in range(200)], ["vileness", "vilely", "grimword"]
    rows = []
    for i in range(1200):
        toxic, poor = i % 5 == 0, i % 7 == 0
        words = pick.choices(plain, k=40) + (pick.choices(bad, k=3) if toxic else []) + (["junk"] * 3 if poor else [])
        rows.append((i, " ".join(words), int(poor), int(toxic), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, low_quality int, toxic int, p_toxic string")
    chain = toxicity.train_chain(docs.where("doc_id < 800"))
    odd = spark.createDataFrame([(-1, None, 0, 0, "x"), (-2, "", 0, 0, "x")], docs.schema)
    scored = toxicity.score_documents(docs.where("doc_id >= 800").unionByName(odd), chain).collect()
    right = sum((r.p_toxic >= toxicity.THRESHOLD) == bool(r.toxic) for r in scored)
    assert len(scored) == 402 and right >= 395


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (substrings.remove_repeats(docs), fingerprints.near_duplicates(docs),
                  contamination.find_contamination(docs, items), credentials.scan_secrets(docs),
                  personal.find_personal_data(docs), mixing.mix(docs, [1.0], 1.5)):
        assert found.count() == 0


def test_digest_of_kept_text(docs):
    row = substrings.remove_repeats(docs.where("doc_id = 3")).first()
    assert hashlib.sha256(row.kept.encode()).hexdigest() == hashlib.sha256(b"one").hexdigest()
