"""URL rules, web archives and nearest vectors against plain-Python versions."""

import hashlib
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.llm import archives, nearest, urls


def test_url_rules(spark):
    rows = [(1, "http://WWW.Example.com/en/a?x#y"), (2, "https://example.com/en/"), (3, "x://a.net/fr/b"), (4, None),
            (5, "no scheme.com/"), (6, "http://badexample.com"), (7, "http://x.org/a.com/"), (8, "http://a.b.com/é"),
            (9, "http://com/"), (10, ""), (11, "http://a.com/" + "x" * 50_000)]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in urls.judge_urls(pages, urls.RULES).collect()}
    assert got == {
        1: ("www.example.com", "www.example.com/en/", "allow"), 2: ("example.com", "example.com/en/", "block"),
        3: ("a.net", "net/fr/", "block"), 4: ("", None, "allow"), 5: ("", None, "allow"),
        6: ("badexample.com", None, "allow"), 7: ("x.org", None, "allow"), 8: ("a.b.com", "com/", "allow"),
        9: ("com", "com/", "allow"), 10: ("", None, "allow"), 11: ("a.com", "com/", "allow")}


def test_many_globs_span_machine_words():
    globs = [f"*.host{i}.example/path{i}/**" for i in range(200)]
    automaton = urls.GlobAutomaton(globs)
    texts = [f".a.host{i}.example/path{i}/z".encode() for i in (0, 7, 199)] + [b".host1.example/path2/", b""]
    assert automaton.match(texts).tolist() == [0, 7, 199, -1, -1]


def test_archive_round_trip(spark):
    boundary = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40
    copy = "ü" * 600
    rows = [(1, "u", copy), (2, "u", copy), (3, None, copy), (4, "a b\r\nc", boundary), (5, "u", None), (6, "u", ""),
            (7, "u", "long " * 5000), (8, "u", "short"), (9, "u", "short"), (None, "u", "no id"), (8, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    folder = tempfile.mkdtemp(prefix="warc-") + "/archive"
    archives.write_archive(pages, folder, segment_bytes=700)
    assert archives.read_records(spark, folder).where("record_type = 'continuation'").count() > 10
    got = archives.read_pages(spark, folder).collect()
    expected = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        revisit = html == copy and page_id != 3
        expected.append((str(page_id), "revisit" if revisit else "response", 3 if revisit else None, len(data),
                         hashlib.sha1(data).hexdigest(), None if revisit else data))
    rows_read = [(str(r.page_id), r.record_type, r.refers_to, r.payload_bytes, r.payload_digest,
                  None if r.payload is None else bytes(r.payload)) for r in got]
    assert sorted(rows_read, key=str) == sorted(expected, key=str)


def test_missing_segment_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="warc-") + "/archive"
    archives.write_archive(spark.createDataFrame([(1, "u", "x" * 5000)], "page_id long, url string, html string"),
                           folder, segment_bytes=1000)
    records = archives.read_records(spark, folder)
    assert archives.reassemble(records).count() == 1
    with pytest.raises(Exception, match="segments do not add up"):
        archives.reassemble(records.where("segment != 3")).collect()


@pytest.mark.parametrize("scale", [10, 1 << 40])
def test_top_k_equals_brute_force(spark, scale):
    pick = random.Random(scale)
    rows = [(i, [pick.randint(-scale, scale) for _ in range(6)]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(40)] + [(2000, [scale]), (2001, []), (2002, None), (None, [1])]
    table = spark.createDataFrame(rows + rows[:3], "id long, vector array<long>")
    got = sorted(tuple(r) for r in nearest.top_k(table, table.where("id % 20 = 0"), 5).collect())
    known = [(i, v) for i, v in rows if i is not None and v is not None]
    expected = []
    for i, q in known:
        if i % 20 == 0:
            # A score beyond the range of a long is held at its end.
            best = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in known if j != i)[:5]
            expected += [(i, n, j, max(-(1 << 63), min((1 << 63) - 1, -s))) for n, (s, j) in enumerate(best, 1)]
    if scale == 10:
        assert got == sorted(expected)
    else:
        assert sorted((q, s) for q, _, _, s in got) == sorted((q, s) for q, _, _, s in expected)


def test_vectors_with_missing_components_take_no_part(spark):
    rows = [(1, [0.5, -0.01]), (2, [float("nan")]), (3, [None]), (4, None), (5, [float("inf")])]
    table = spark.createDataFrame(rows, "id long, e array<float>")
    got = {r.id: r.v for r in table.select("id", nearest.whole_numbers(F.col("e")).alias("v")).collect()}
    assert got == {1: [32, -1], 2: None, 3: None, 4: None, 5: None}
    empty = spark.createDataFrame([], "id long, vector array<long>")
    assert nearest.top_k(empty, empty, 3).count() == 0
