"""Archives read back through their index. All pages are made up for these tests."""

from __future__ import annotations

import hashlib

from layercake.llm.warc import look_up, read_captures, url_key, write_archive

BIG = "<p>é " * 400


def made_pages():
    urls = ["https://www.Example.org/a b?x=1#y", "http://example.org", None, "no scheme", "", "https://example.org/é\n2"]
    rows = [(i, urls[i % 6], BIG if i % 3 == 0 else f"{i}" * (i * 40), "x") for i in range(60)]
    return rows + [(100, "u://small", "ab", "x"), (101, "u://small", "ab", "x"), (102, "u://small", None, "x"), (None, "u://small", BIG, "x"), (57, urls[3], BIG, "x")]


def test_keys_reverse_the_host():
    assert url_key("https://www.Example.org/A b?x#y") == "org,example,www)/A%20b?x#y"
    assert url_key("http://example.org") == "org,example)/" and url_key(None) == "-"


def test_round_trip_and_revisits(spark, folder):
    rows = made_pages()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(5)
    archive = write_archive(pages, folder + "/warc", "page_id", "url", "html", block_lines=7)
    assert archive.directory.count() >= 9
    got = read_captures(look_up(archive, pages.select("url")), with_payload=True).collect()
    want = []
    for page, _, html, _ in rows:
        data = (html or "").encode()
        revisit = html == BIG and page != 57
        want.append((page and str(page) or (None if page is None else "0"), len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                     "57" if revisit else None, None if revisit else data))
    key = lambda r: (r[0] or "", r[1])
    assert sorted((tuple(r[:5]) + (r[5] if r[5] is None else bytes(r[5]),) for r in got), key=key) == sorted(want, key=key)


def test_only_the_wanted_urls(spark, folder):
    pages = spark.createDataFrame(made_pages(), "page_id long, url string, html string, digest string")
    archive = write_archive(pages, folder + "/warc", "page_id", "url", "html", block_lines=3)
    found = look_up(archive, spark.createDataFrame([("u://small",), ("u://none",), ("u://small",)], "url string"))
    assert sorted(r.id or "" for r in found.collect()) == ["", "100", "101", "102"]
    assert look_up(write_archive(pages.limit(0), folder + "/none", "page_id", "url", "html"), pages.select("url")).count() == 0
