import gzip
import hashlib
import io
import zipfile

import pytest

from relworks.llm import archives, url_filter

SCHEMA = "page_id long, url string, html string, host string, digest string"


def pages():
    """Made-up pages: copies above and below the size that is stored once, and odd rows."""
    big, small = "<p>é</p>" * 300, "<p>x</p>"
    rows = [(i, f"http://a{i % 3}.example.org/{i}", big if i % 3 == 0 else small if i % 3 == 1 else f"<b>{i}</b>" * 300) for i in range(40)]
    rows += [(40, None, None), (41, "no scheme", ""), (42, "http://x\r\nWARC-Type: revisit/ y", big), (43, "", "\r\n\r\n"), (None, "http://x/", "<i>")]
    return [(*r, "x", "y") for r in rows + rows[:2]]


def test_archives_give_back_every_page(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "PACKAGE_BYTES", 3000)
    frame = spark.createDataFrame(pages(), SCHEMA).repartition(2)
    archives.write_archives(frame, scratch + "/packages")
    got = {}
    for r in archives.read_archives(spark, scratch + "/packages").collect():
        got.setdefault(r.page_id, []).append(r)
    assert sum(map(len, got.values())) == len(pages())
    for page_id, _, html, *_ in pages():
        data = (html or "").encode()
        same = [i for i, _, h, *_ in pages() if h == html] if len(data) >= 1000 else [page_id]
        for r in got[page_id]:
            assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
            assert r.refers_to == (None if page_id == max(same) else max(same))
            assert r.record_type == ("response" if r.refers_to is None else "revisit")
            assert r.payload == (data if r.refers_to is None else None)


def test_packages_with_other_names_and_indexes(spark, scratch):
    def packed(*ids):
        texts = {i: f"<p>{i}</p>".encode() for i in ids}
        records = [gzip.compress(archives.record(i, None, t, hashlib.sha1(t).hexdigest(), None, "2025-01-01T00:00:00Z")) for i, t in texts.items()]
        starts = [sum(map(len, records[:k])) for k in range(len(records))]
        return b"".join(records), [(str(a), str(len(r))) for a, r in zip(starts, records)]

    (first, at), (second, _) = packed(1, 2, 3), packed(4, 5)
    info = gzip.compress(b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
    lines = ["!meta of the index"] + [f'org,example)/ 2025 {{"filename": "a.warc.gz", "offset": "{a}", "length": "{n}"}}' for a, n in at]
    with zipfile.ZipFile(scratch + "/made-up.wacz", "w") as package:
        package.writestr("archive/a.warc.gz", first)
        package.writestr("archive/b.warc.gz", info + second)  # no index names it
        package.writestr("indexes/index.cdx", "\n".join(lines))
        package.writestr("indexes/again.cdxj", lines[1])
        package.writestr("datapackage.json", "{}")
    rows = archives.read_archives(spark, scratch).collect()
    assert sorted((r.page_id, bytes(r.payload)) for r in rows) == [(i, f"<p>{i}</p>".encode()) for i in range(1, 6)]


def test_no_pages_give_no_archive(spark, scratch):
    archives.write_archives(spark.createDataFrame([], SCHEMA), scratch + "/packages")
    assert archives.read_archives(spark, scratch + "/packages").count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_members_of_zip_files(monkeypatch, wide):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    texts = {f"folder/é{i}": bytes([i]) * (i * 30) for i in range(5)}
    with zipfile.ZipFile(file, "w") as package:
        for name, data in texts.items():
            package.writestr(name, data)
        package.writestr("packed", b"x" * 100, zipfile.ZIP_DEFLATED)
        package.comment = b"PK\5\6 a comment that looks like a directory's end"
    data = file.getvalue()
    found = archives.members(lambda start, n: data[start:start + n], len(data))
    assert {name: data[m.start:m.start + m.size] for name, m in found.items()} == texts
    with pytest.raises(ValueError):
        archives.members(lambda start, n: b"nothing"[start:start + n], 7)


def test_rules_decide_by_length(spark):
    want = {
        "http://WWW.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/?q": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://example.com/fr/": ("example.com", "/fr/", "com/", "allow"),
        "http://notexample.com/en/#x": ("notexample.com", "/en/", "com/", "allow"),
        "ftp://a.net/es/b": ("a.net", "/es/b", "net/es/", "block"),
        "http://a.org/en/": ("a.org", "/en/", None, "allow"),
        "http://b.com": ("b.com", "", None, "allow"),
        "http://É.NET/fr": ("É.net", "/fr", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    rows = [(i, url, None, "x", "y") for i, url in enumerate(want)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in sorted(got, key=lambda r: r.page_id)] == list(want.values())
    assert url_filter.judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0


def test_distrust_spreads_to_who_links_to_blocked_hosts(spark):
    def link(*hosts):
        return "".join(f'<a class="x" HREF="http://{h}/">' for h in hosts)

    rows = [(i, f"http://bad{i}.net/es/{k}", link("farm.org"), "x", "y") for i in range(4) for k in range(5)]
    rows += [(100, "http://farm.org/", link("bad0.net", "bad1.net", "bad2.net", "bad3.net"), "x", "y"),
             (101, "http://news.org/", link("good.com"), "x", "y"), (102, "http://good.com/", link("news.org"), "x", "y")]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[100].verdict, got[101].verdict) == ("block", "allow")
    assert got[101].trust > 0 == got[101].distrust


@pytest.mark.parametrize("size", [1, 1000])
def test_hosts_are_judged_alike_at_any_size(spark, size):
    bad = [(i, f"http://bad{i % 4}.net/es/{i}", '<a href="http://farm.org/">', "x", "y") for i in range(20)]
    farm = [(100 + i, f"http://farm.org/{i}", "".join(f'<a href="http://bad{k}.net/">' for k in range(4)), "x", "y") for i in range(size)]
    # A good host links to this one, which also links to a blocked host.
    news = [(2000 + i, f"http://news.org/{i}", '<a href="http://bad0.net/">', "x", "y") for i in range(size)]
    good = [(4000, "http://good.com/", '<a href="http://news.org/">', "x", "y")]
    # One page in ten is blocked.
    mixed = [(5000 + i, f"http://mixed.net/{'en' if i % 10 else 'es'}/", None, "x", "y") for i in range(10 * size)]
    got = url_filter.judge_urls(spark.createDataFrame(bad + farm + news + good + mixed, SCHEMA))
    verdicts = {(r.host, r.verdict) for r in got.where("rule IS NULL").select("host", "verdict").distinct().collect()}
    assert verdicts == {("farm.org", "block"), ("news.org", "allow"), ("mixed.net", "allow")}


def test_links_with_and_without_a_scheme(spark):
    html = '<a href="//A.org/x"> <a href=\'https://b.org\'> <a href=//c.org> <a href="/d.org//e.org"> <a href="f.org">'
    links = url_filter.host_links(spark.createDataFrame([("g.org", html)], "host string, html string"))
    assert {r.b for r in links.where("a = 'g.org'").collect()} == {"a.org", "b.org", "c.org"}


def test_ranks_and_verdicts_equal_a_plain_iteration(spark):
    # Made-up hosts with their links, and for each page whether a rule blocks it.
    links = {"a.org": ["b.org", "c.org", "d.net"], "b.org": ["c.org"], "c.org": ["a.org"], "d.net": ["c.org", "e.org"], "e.org": ["d.net", "f.net"], "f.net": ["e.org"], "g.org": []}
    pages = {"a.org": [0, 0], "b.org": [0], "c.org": [0] * 9, "d.net": [1, 1, 0], "e.org": [0], "f.net": [1], "g.org": [0]}
    blocked = {h: sum(p) / len(p) for h, p in pages.items()}
    ends = [(a, b) for a, bs in links.items() for b in bs]
    trust, distrust = dict.fromkeys(links, 0.0), dict.fromkeys(links, 0.0)
    for _ in range(200):
        trust = {h: 0.15 * (1 - blocked[h]) + 0.85 * sum(trust[a] * (1 - blocked[a]) / len(links[a]) for a, b in ends if b == h) for h in links}
        distrust = {h: 0.15 * blocked[h] + 0.85 * sum(distrust[b] / sum(y == b for _, y in ends) for a, b in ends if a == h) for h in links}
    rows = [(i, f"http://{h}/{'es' if p else 'en'}/", "".join(f'<a href="http://{b}/">' for b in links[h]), "x", "y")
            for i, (h, p) in enumerate((h, p) for h, ps in pages.items() for p in ps)]
    got = url_filter.judge_urls(spark.createDataFrame(rows + rows[-1:], SCHEMA)).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert (r.trust, r.distrust) == pytest.approx((trust[r.host], distrust[r.host]), rel=0.1, abs=1e-9)
        assert r.verdict == ("block" if r.rule else "block" if distrust[r.host] and distrust[r.host] >= trust[r.host] else "allow")
    assert {r.verdict for r in got if not r.rule} == {"allow", "block"}
