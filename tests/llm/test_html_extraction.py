"""Tests that HTML extraction recovers known articles from synthetic pages."""

import html
import random
import re
from collections import defaultdict

import pytest

from tarmac.llm import html_extraction, plans
from tarmac.llm.html_blocks import Zone, parse_blocks
from tarmac.llm.html_extraction import extract_main_text
from tests.llm.samples import random_text, read_stored_rows, with_conflicting_columns
from tests.support.compare import rows

PAGES_SCHEMA = "page_id long, url string, html string"
NOTICE = "Our weekly letter brings you every story first."


def run_extraction(spark, pages):
    pages_df = with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA))
    return rows(extract_main_text(pages_df), "page_id", "text")


def paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def unmarked_page(texts, ad_id):
    """Build a page with no semantic tags or classes to identify its boilerplate."""
    return (
        "<div><div>Front page</div><div>Politics</div><div>Weather</div><div>Sport</div>"
        f"<div>Puzzles</div></div><div>{paragraphs(texts)}</div>"
        f"<div>Buy the wonderful product number {ad_id} while it lasts</div>"
        "<div>All rights are reserved by the made-up publisher.</div><div>Top</div>"
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a \n <b>b</b>c<br>d&amp;&#233;&#x20AC;&lt;p&gt;<p>e",
            ["a bc d&é€<p>", "e"],
        ),
        (
            "<title>t</title><SCRIPT>'</p>'</script><style>p{}</style><!-- <p>c -->a < b",
            ["a < b"],
        ),
        ('<p title="a>b">x</p></div></span>y<script>never closed', ["x", "y"]),
        ("<nav><ul><li>a<li>b</nav>c<aside>d</aside><form><p>e</form><footer>f", ["c"]),
        (
            "<header>a</header><article><header><h1>b</h1></header>c<footer>d</footer>",
            ["b", "c"],
        ),
        (
            '<div id="comments"><article>a</article></div><p class="cookie-notice">b<p>c',
            ["c"],
        ),
        ('<p>a<span class="ad"><span>b</span>c</span>d<button>e</button></p>', ["ad"]),
        (
            '<div class="has-sidebar shadow">a</div><p hidden>b<p style="display: none">c',
            ["a"],
        ),
        (
            "<form><main><table><tr><td>a<td>b<tr><td>c</table></main>d</form>",
            ["a", "b", "c"],
        ),
        (f"&#{'9' * 5000};", ["�"]),
    ],
)
def test_classifies_blocks_by_markup(page, expected):
    assert [
        block.text for block in parse_blocks(page) if block.zone != Zone.FURNITURE
    ] == expected


@pytest.mark.parametrize(
    "unit", ["<div>", "<a b='", "<!--", "</p>", "<script ", "<", "<b id=ad>"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert len(list(parse_blocks(unit * 100_000))) <= 1


def expected_article_text(page):
    article_html = re.sub(
        "</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1]
    )
    blocks = (
        " ".join(html.unescape(block).split())
        for block in re.split("<.*?>", article_html)
    )
    return "\n\n".join(filter(None, blocks))


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    pages = read_stored_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (n, url, expected_article_text(page), len(expected_article_text(page)))
        for n, url, page in pages
    ]
    result_df = plans.main_texts(spark, sample_dir)
    assert rows(result_df, "page_id", "url", "text", "n_chars") == sorted(expected)


def test_extracts_most_sample_articles_from_one_host_without_semantic_markup(
    spark, sample_dir
):
    pages = read_stored_rows(sample_dir, "pages", "page_id", "html")
    # Also replace the original hostnames in the footers.
    hint_pattern = r'(?<=[</])(nav|article|footer|div class="ad")(?=>)|(?<=&copy; )\S+'
    actual = dict(
        run_extraction(
            spark, [(n, "//a", re.sub(hint_pattern, "div", page)) for n, page in pages]
        )
    )
    assert sum(
        actual[n] == expected_article_text(page) for n, page in pages
    ) > 0.95 * len(pages)


def test_removes_repeated_sentence_from_block(spark):
    texts = [(f"{random_text(n, 20)}.", f"{random_text(n + 9, 20)}.") for n in range(3)]
    pages = [
        (n, "//a", f"<div>{before} {NOTICE} {after}</div>")
        for n, (before, after) in enumerate(texts)
    ]
    assert run_extraction(spark, pages) == [
        (n, " ".join(pair)) for n, pair in enumerate(texts)
    ]


@pytest.mark.parametrize("shard_tokens", [20, 2**18])
def test_detects_unmarked_boilerplate_by_repetition(
    spark, as_if_large, monkeypatch, shard_tokens
):
    monkeypatch.setattr(html_extraction, "SHARD_TOKENS", shard_tokens)
    articles = [
        [random_text(3 * n + line, 30) for line in range(3)] for n in range(120)
    ]
    for article in articles[:10]:
        article.insert(1, "A long quotation that several of the articles share.")
    articles[51] = articles[52] = articles[50]
    hosts = "http://a.example", "https://WWW.A.example:443"
    pages = [
        (n, f"{hosts[n % 2]}/{n}", unmarked_page([first, NOTICE, *rest], n % 60))
        for n, (first, *rest) in enumerate(articles)
    ]
    assert run_extraction(spark, pages) == [
        (n, "\n\n".join(texts)) for n, texts in enumerate(articles)
    ]


def test_page_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "SHARD_TOKENS", 100)
    rng = random.Random(8)
    choices = [letter * n for letter in "abc" for n in (4, 11, 17)]
    page_blocks = [rng.choices(choices, k=rng.randrange(12)) for _ in range(80)]
    pages_by_run = defaultdict(set)
    runs = [
        (n, range(start, stop), (n % 2, *texts[start:stop]))
        for n, texts in enumerate(page_blocks)
        for stop in range(len(texts) + 1)
        for start in range(stop)
        if len("".join(texts[start:stop])) >= 30
    ]
    for n, _, run in runs:
        pages_by_run[run].add(n)
    boilerplate = {
        (n, i)
        for n, positions, run in runs
        if len(pages_by_run[run]) > 1
        for i in positions
    }

    pages, expected = [], []
    for n, texts in enumerate(page_blocks):
        page = f"<div>{paragraphs(texts)}</div><section>{random_text(n, 99)}</section>"
        content_blocks = [
            text for i, text in enumerate(texts) if (n, i) not in boilerplate
        ]
        pages.append((n, f"//host{n % 2}.example", page))
        expected.append((n, "\n\n".join([*content_blocks, random_text(n, 99)])))
    assert run_extraction(spark, pages) == expected


def test_removes_unmarked_comments_and_preserves_full_article(spark):
    first, second, third = (random_text(seed, 40) for seed in range(3))
    comments = "".join(
        f"<div class=z><b>reader</b><p>{random_text(n, 20)}</div>" for n in (7, 8, 9)
    )
    layouts = [
        f"<div class=x><h1>Title</h1><p>{first}<p>{second}<table><tr><td>{third}</table></div>",
        f"<h1>Title</h1><div class=x><div>{first}</div><div>{second}</div><ul><li>{third}</ul></div>",
        f"<div><h1>Title</h1></div><section><p>{first}<p>{second}</section><section><p>{third}</section>",
        f"<main><h1>Title</h1><article><p>{first}<p>{second}<p>{third}</article>",
    ]
    pages = [
        (n, None, f"{page}<div class=y>{comments}</div>")
        for n, page in enumerate(layouts)
    ]
    assert {text for _, text in run_extraction(spark, pages)} == {
        f"Title\n\n{first}\n\n{second}\n\n{third}"
    }


def test_edge_case_rows(spark):
    page = f"<div>{random_text(1, 20)}</div><div>{NOTICE}</div>"
    long_text = random_text(2, 200_000)
    pages = [
        (1, "https://a.example/", None),
        (2, "https://a.example/", ""),
        (3, "https://a.example/", page),
        (3, "https://a.example/", page),
        (4, None, page),
        (None, "not a url", f"<nav>menu</nav>{long_text}"),
        (5, "https://b.example/", "<nav>only a menu</nav>"),
    ]
    text = f"{random_text(1, 20)}\n\n{NOTICE}"
    expected = [
        (None, long_text),
        (1, ""),
        (2, ""),
        (3, text),
        (3, text),
        (4, text),
        (5, ""),
    ]
    assert run_extraction(spark, pages) == expected


def test_empty_input(spark):
    assert run_extraction(spark, []) == []
