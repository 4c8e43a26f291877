"""Main text of invented pages, in layouts that the trees have and have not seen."""

import numpy as np
import pytest

from tabspark.llm import dom, html_extraction

SCHEMA = "page_id long, html string, text string, n_chars int"


def sentence(rng, least=5, most=25):
    return " ".join("".join(rng.choice(list("aeiounrst"), rng.integers(2, 8))) for _ in range(rng.integers(least, most))).capitalize() + "."


def marked_page(rng):
    links = "".join(f'<li><a href="/{i}">{sentence(rng, 1, 2)}</a></li>' for i in range(5))
    body = "".join(f"<p>{' '.join(sentence(rng) for _ in range(rng.integers(1, 6)))}</p>" for _ in range(rng.integers(2, 9)))
    return (f"<html><head><title>t</title><script>x='</p>'</script></head><body><nav><ul>{links}</ul></nav>"
            f'<div class="ad">{sentence(rng)}</div><article><h1>{sentence(rng)}</h1>{body}</article><footer>&copy; {sentence(rng)}</footer></body></html>')


@pytest.fixture(scope="module")
def trees(spark):
    rng = np.random.default_rng(2)
    return html_extraction.train(spark.createDataFrame([(i, marked_page(rng), "", 0) for i in range(150)], SCHEMA))


def texts(spark, trees, pages):
    df = spark.createDataFrame([(i, page, "old", 0) for i, page in enumerate(pages)], SCHEMA)
    rows = html_extraction.extract_text(df, trees).collect()
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in sorted(rows, key=lambda row: row.page_id)]


def test_markup_and_white_space(spark, trees):
    pages = [None, "", "<html><body></body></html>",
             "<body><article><h1>Caf&eacute; &amp;\n  more</h1><p>One <b>bo</b>ld\tword<br>and a second line.<p>Left open, then "
             "<a href='x>y'>linked</a> text.<!-- no <p>comment</p> --><ul><li>first thing<li>second thing</ul></article>",
             "<body><article><p>5 &lt; 6 and a &#8217;quote&#x2019;, it was said.</p><script>var a = '</article>';</script><p>The end of it, at last.</p></article></body>"]
    assert texts(spark, trees, pages) == [
        "", "", "", "Café & more\nOne bold word and a second line.\nLeft open, then linked text.\nfirst thing\nsecond thing",
        "5 < 6 and a ’quote’, it was said.\nThe end of it, at last."]


def test_other_layouts(spark, trees):
    rng = np.random.default_rng(9)
    pages, want = [], []
    for _ in range(60):
        main = [" ".join(sentence(rng, 8) for _ in range(rng.integers(2, 6))) for _ in range(rng.integers(2, 7))]
        body = "".join(f"<p>{x}</p>" for x in main)
        noise = [sentence(rng) for _ in range(6)]
        pages.append(f'<body><header class="site-header"><p>{noise[0]}</p></header><div class="cookie-notice"><p>{noise[1]}</p></div>'
                     f'<aside><p>{noise[2]}</p></aside><div id="main-content"><div class="post">{body}</div>'
                     f'<div class="comments"><p>{noise[3]}</p></div><form><p>{noise[4]}</p></form></div><div class="sidebar">{noise[5]}</div></body>')
        want.append("\n".join(main))
    got = texts(spark, trees, pages)
    assert np.mean([a == b for a, b in zip(got, want)]) > 0.95


def test_choices_agree_with_their_ancestors():
    rng = np.random.default_rng(4)
    nodes = dom.Nodes()
    dom.read_page(nodes, 0, "<div><div><p>a</p><p>b</p></div>c<div>d</div></div>")
    odds = rng.normal(size=len(nodes.parent))
    parent = nodes.parent

    def fits(choice):
        return all(parent[i] < 0 or choice[parent[i]] for i in range(len(choice)) if choice[i])

    choices = [[bool(n >> i & 1) for i in range(len(odds))] for n in range(2 ** len(odds))]
    best = max((c for c in choices if fits(c)), key=lambda c: odds[np.array(c)].sum())
    assert html_extraction.consistent(nodes, odds).tolist() == best


def test_a_table_without_marked_pages(spark):
    page = "<body><div class='menu'>Home</div><div>Some text, as it stands.</div></body>"
    df = spark.createDataFrame([(1, page, "", 0), (1, page, "", 0)], SCHEMA)
    assert html_extraction.train(df) is None
    assert texts(spark, None, [page, page]) == ["Some text, as it stands."] * 2
    assert html_extraction.extract_text(df.limit(0), None).count() == 0


def test_very_deep_and_long_pages_are_read_whole():
    nodes = dom.Nodes()
    dom.read_page(nodes, 0, "<div>" * 5000 + "deep" + "<p>word</p>" * 50_000)
    assert sum(bool(x) for x in nodes.text) == 50_001
    assert html_extraction.consistent(nodes, np.ones(len(nodes.parent))).all()
