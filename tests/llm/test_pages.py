import re
import time

import pytest

from parcelstat.llm import page_text, url_rules


def test_main_text_of_unseen_pages(spark):
    field = page_text.trained_field(page_text.sample_pages())
    pages = page_text.sample_pages(copies=3, seed=77)
    rows = [(i, None, re.sub(" data-main", "", x)) for i, x in enumerate(pages)] + [(900, "u", None), (901, "u", ""), (901, "u", ""), (None, None, "<p")]
    out = {r.page_id: r for r in page_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string"), field).collect()}
    want = ["\n".join(b[0] for b in page_text.blocks(x) if b[3]) for x in pages]
    assert sum(out[i].text == x for i, x in enumerate(want)) >= 0.95 * len(want)
    assert all(r.n_chars == len(r.text) for r in out.values()) and out[900].text == out[901].text == ""


def test_main_text_of_unseen_layouts(monkeypatch):
    layouts, right = page_text.LAYOUTS, []
    for k, layout in enumerate(layouts):
        monkeypatch.setattr(page_text, "LAYOUTS", layouts[:k] + layouts[k + 1 :])
        field = page_text.trained_field(page_text.sample_pages())
        monkeypatch.setattr(page_text, "LAYOUTS", (layout,))
        for page in map(page_text.blocks, page_text.sample_pages(copies=3, seed=9)):
            right += [main == b[3] for b, main in zip(page, field.decoded(page_text.block_features(page)), strict=True)]
    assert sum(right) > 0.8 * len(right)


@pytest.mark.parametrize("page", ["<div>x" * 100_000, "<div><b>x</p>" * 50_000, "<p>x</span>" * 50_000])
def test_deep_nesting_takes_no_longer_than_flat_pages(page):
    start = time.monotonic()
    assert len(page_text.blocks(page)) >= 50_000
    assert time.monotonic() - start < 10


def test_blocks_of_untidy_markup():
    page = '<script>var t="</p>";</script><ul><li>a<li>b</ul></i><p>x &amp;lt;\n <b>y<br>z<p>w</div><!-- <p>no'
    assert [b[0] for b in page_text.blocks(page)] == ["a", "b", "x &lt; y z", "w"]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<html><head><meta charset=utf-8><title>t</title><body><p>a</p><p>b</p>", ["a", "b"]),
        ("<head><title>t</title><style>p {}</style><p>a<p>b", ["a", "b"]),
        ("<title>t</title><p>a", ["a"]),
        ("<head><title>t</head><body><p>a", ["a"]),
        ("<p>a <svg class=x /> b</p><p>c</p>", ["a b", "c"]),
        ("<p>a</p><svg><g><text>no</text></g><p>b</p><svg><title>no</title><path/></svg><p>c", ["a", "b", "c"]),
        ("<div><button>no <b>no</b></div><p>a</p><button><div>no</div></button><p>b", ["a", "b"]),
        ("<div><select><option>no<!-- <p> --><option>no</div><p>a</p><select><option>no</select><p>b", ["a", "b"]),
    ],
)
def test_missing_end_tags_drop_no_text(page, texts):
    assert [b[0] for b in page_text.blocks(page)] == texts


def test_decoding_finds_the_best_sequence():
    from itertools import product

    field = page_text.trained_field(page_text.sample_pages(copies=1))
    for page in page_text.sample_pages(copies=1, seed=5):
        x = page_text.block_features(page_text.blocks(page))[:10]
        e = field.emissions(x)

        def score(labels):
            return sum(a * b for a, b in zip(e, labels)) + field.first * labels[0] + sum(field.moves[i, j] for i, j in zip(labels, labels[1:]))

        assert abs(score(field.decoded(x)) - max(map(score, product((0, 1), repeat=len(x))))) < 1e-9


def test_url_rules(spark):
    urls = ["http://a.org/x", "http://ORG/", "http://example.org/es/1", "http://www.example.org/en/12", "http://notexample.org/es/", "x://b.com/fr/?q", "http://com/de/", "http://com/de", None, "no host", "http://org?a=/"]
    want = ["org/", "org/", "example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None, None, None, None]
    table = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    out = {r.page_id: r for r in url_rules.filtered_urls(table).collect()}
    assert [out[i].rule for i in range(len(urls))] == want
    assert out[8].host == out[8].path == out[9].host == "" and out[1].host == "org"
    assert url_rules.filtered_urls(table.limit(0)).collect() == []


def test_mined_url_rules(spark):
    # Made-up hosts: written rules block the shops of one domain and allow its news.
    rows = [(i, f"http://{'shop' if i % 2 else 'news'}.s{i % 7}.{'net' if i < 400 else 'org'}/p{i}") for i in range(800)]
    rules = [(f"{kind}.s{k}.org/", verdict) for k in range(7) for kind, verdict in (("shop", "block"), ("news", "allow"))]
    out = url_rules.filtered_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    assert len(out) == 400 and all(r.verdict == ("block" if r.page_id % 2 else "allow") for r in out)


def test_parts_that_always_come_together_count_as_one(spark):
    # Made-up hosts, each with many path parts of its own.
    parts = lambda kind: "/".join(f"{kind}{chr(97 + k)}" for k in range(25))
    rows = [(i, f"http://{'x' if i < 300 else 'y'}.org/{parts('shop' if i % 2 else 'news')}") for i in range(600)]
    rows += [(700, "http://z.net/shopc"), (701, "http://z.net/newsd/other")]
    rules = [("x.org/shop", "block"), ("x.org/news", "allow")]
    out = url_rules.filtered_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    assert len(out) == 302 and all(r.verdict == ("block" if r.page_id % 2 == (r.page_id < 700) else "allow") for r in out)
