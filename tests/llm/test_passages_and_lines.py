"""Repeated passages, boilerplate lines and address rules against plain Python."""

import random
import re
from collections import Counter, defaultdict

from cinerank.llm import line_spread, passages, url_rules
from rows import documents, odd_texts


def _prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_chunks_cover_a_text_and_survive_an_insertion():
    rng = random.Random(1)
    text = _prose(rng, 5000).encode()
    for data in (text, b"", b"x", b"ab" * 20_000):
        ends = passages.chunk_ends(data).tolist()
        assert ends == sorted(set(ends)) and (ends[-1] == len(data) if data else not ends)
        assert all(b - a <= passages.LONGEST for a, b in zip([0] + ends, ends))
    moved = text[:9000] + b"inserted" + text[9000:]

    def pieces(data):
        ends = passages.chunk_ends(data).tolist()
        return {data[a:b] for a, b in zip([0] + ends, ends)}
    assert len(pieces(text) - pieces(moved)) <= 3


def test_repeated_passages_are_found_and_nothing_else(spark):
    rng = random.Random(2)
    shared = [_prose(rng, 55) for _ in range(3)]
    texts = {i: _prose(rng, 120) for i in range(40)}
    planted = {20: 0, 25: 0, 30: 1, 35: 1, 38: 2, 39: 2}
    for i, s in planted.items():
        texts[i] = f"{_prose(rng, 30 + i)} {shared[s]} {_prose(rng, 50)}"
    rows = [*texts.items(), (30, texts[30]), (None, shared[0]), (50, None), (51, ""), (52, "short"), (53, "short")]
    found = passages.repeated_passages(documents(spark, rows).repartition(3)).collect()
    assert {(r.doc_id, tuple(r.first_ids)) for r in found} == {(25, (20,)), (35, (30,)), (39, (38,))}
    for r in found:
        passage = shared[planted[r.doc_id]]
        assert texts[r.doc_id][r.start:r.start + r.size] in f" {passage} " and r.size >= 0.6 * len(passage)
    assert passages.repeated_passages(documents(spark, [])).collect() == []


def _boilerplate(rows, least):
    sites = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if line.strip(" "):
                sites[line.strip(" ")].add(site or "")
    return {line for line, s in sites.items() if len(s) >= least}


def test_boilerplate_lines_near_the_threshold_are_counted_exactly(spark):
    rng = random.Random(3)
    rows = [(i, t, "odd") for i, t in enumerate(odd_texts(20))]
    for n in (2, 18, 19, 20, 21, 22, 40):  # lines on n sites, several times on each
        rows += [(100 * n + s, f"{_prose(rng, 9)}\n  seen on {n} \n{_prose(rng, 9)}\nseen on {n}", f"site{s}") for s in range(n) for _ in range(2)]
    rows += [(9000 + i, "one site only\n" + _prose(rng, 9), "hot") for i in range(200)]
    rows += [(9900, "seen on 40", "x"), (None, "seen on 40\n" + _prose(rng, 9), None), (9901, None, None)]
    docs = documents(spark, rows, source=True).repartition(4)
    lines = _boilerplate(rows, 20)
    assert lines == {"seen on 20", "seen on 21", "seen on 22", "seen on 40"}
    got = line_spread.cut_lines(docs, line_spread.boilerplate_lines(docs, min_sites=20))
    assert got.columns == docs.columns and got.schema["text"].dataType == docs.schema["text"].dataType

    def cut(text):
        kept = "\n".join(x for x in (text or "").split("\n") if x.strip(" ") not in lines)
        return kept if kept.strip() else text
    want = Counter((i, cut(t), s) for i, t, s in rows)
    assert Counter((r.doc_id, r.text, r.source) for r in got.collect()) == want
    none = documents(spark, [], source=True)
    assert line_spread.cut_lines(none, line_spread.boilerplate_lines(none)).collect() == []


def test_pages_of_mostly_boilerplate_are_cut_and_copied_documents_are_not(spark):
    menu = "\n".join(f"menu entry number {n}" for n in range(9))
    article = "first line of an article\nits second line"
    rows = [(i, f"{menu}\nown {i}", f"site{i}") for i in range(12)]
    rows += [(20 + i, article, f"site{i}") for i in range(12)] + [(40, f"{article}\nand a comment", "site1"), (41, menu, "site2")]
    docs = documents(spark, rows, source=True).repartition(3)
    got = {r.doc_id: r.text for r in line_spread.cut_lines(docs, line_spread.boilerplate_lines(docs, min_sites=10)).collect()}
    assert got == {i: f"own {i}" if i < 12 else text for i, text, _ in rows}


RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("org/fr/no", "block"),
         ("a.org/x", "block"), ("b.org/x", "allow"), (None, "block"), ("com/", None)]


def _verdict(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host, fits = "".join(c.lower() if c.isascii() else c for c in host), []
    for rule, verdict in RULES:
        if rule and verdict:
            name, start = rule.split("/", 1)
            if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
                fits.append((len(rule), len(name), verdict, rule))
    return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, "allow")


def test_address_rules_equal_brute_force(spark):
    rng = random.Random(4)
    hosts = ["example.net", "www.Example.NET", "example.com", "x.example.com", "org", "a.org", "y.b.org", "net", "notnet", "", "ex.net:80", "a..net", "."]
    paths = ["", "/", "/en", "/en/", "/en/x", "/de/1", "/fr/", "/fr/no", "/fr/nothing/2", "//en/", "/x", "/xy/z", "/a\nb/"]
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{h}{p}{rng.choice(['', '?q=/en/', '#://net/', '?'])}" for h in hosts for p in paths]
    urls += [None, "", "net/", "http:/net/", "a://b://net/en/", "x://" + "sub." * 60 + "net/" + "d/" * 200]
    rows = list(enumerate(urls)) + [(1, urls[1]), (None, "http://net/")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string").selectExpr("*", "1 AS host", "2 AS rule", "3 AS digest")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert Counter(map(tuple, got)) == Counter((i, *_verdict(u)) for i, u in rows)
    assert url_rules.judge_urls(pages.where("false"), rules).collect() == []
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.where("false")).collect()} == {"allow"}
