"""The sites, pages and reader comments in this module are fictional test data."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.html_outline import parse_outline
from quotemill.llm.site_templates import extract_main_text, extract_page_text
from quotemill.schemas import LONG, TEXT, schema
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import make_df
from tests.llm.texts import make_prose, with_conflicting_columns

PAGES = schema(page_id=LONG, url=TEXT, html=TEXT)
HTML_FRAGMENTS = "< > </ <p> </p> <div <a> </div> <article> <nav> <!-- =\" ' x &amp <svg/> <li>".split()


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;amp; b&#33;\n &lt;i&gt;<p> c<b>d</b><br>e </p>tail",
            "a &amp; b! <i>\ncd e\ntail",
        ),
        (
            '<title>t</title><script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<header>Site</header><nav>Menu</nav><article><header><h1>Head</h1></header>Body</article>Rest",
            "Head\nBody",
        ),
        (
            '<article><p>Body<div class="adSlot">Buy</div><form>Go</form><div id="comments"><p>Hi</div>End',
            "Body\nEnd",
        ),
        (
            "<article><h1>Head</h1>Body</article><article><h3>Teaser</h3>and more of it</article>",
            "Head\nBody",
        ),
        (
            '<div class="with-sidebar"><h1>Head</h1><p>A longer body</p><aside>More</aside></div>',
            "Head\nA longer body",
        ),
        (
            '<p>a<span hidden>b<span>c</span>d</span>e<button>f</button><p style="display: none">g',
            "ae",
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a\nb\nc\nd\ne"),
        (
            '<article><h2 id="related-work">Related</h2><p><a href="/x">A link</a></article>',
            "Related\nA link",
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000 + "&#" + "9" * 5000, "deep�"),
    ],
    ids=range(10),
)
def test_extracts_single_page_text_from_markup_alone(page, text):
    assert extract_page_text(parse_outline(page), {}, 0) == (text, 0)


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(database=None, deadline=None)
def test_handles_malformed_markup(fragments):
    text, _ = extract_page_text(parse_outline(" ".join(fragments)), {}, 0)
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_removes_subtrees_repeated_within_host_regardless_of_markup(spark):
    def make_page(page_id: int, *paragraphs: str) -> str:
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        return f"<div>Welcome</div><div>Offer {page_id % 3}</div><div>{body}<p>Tell a friend</p></div><div>Bye</div>"

    articles = [
        [make_prose(n, 60), *["A much quoted line"] * (n < 4)] for n in range(12)
    ]
    rows = [
        (n, f"https://user@One.example:80{n}/{n}", make_page(n, *article))
        for n, article in enumerate(articles)
    ]
    expected = [(n, "\n".join(article), 4) for n, article in enumerate(articles)]
    rows.append((20, "https://two.example/", make_page(0, make_prose(20, 60))))
    expected.append(
        (20, f"Welcome\nOffer 0\n{make_prose(20, 60)}\nTell a friend\nBye", 0)
    )
    rows += [
        (n, f"//copies.example/?{n}", f"<nav>{n}</nav><article><p>Same</p></article>")
        for n in range(30, 45)
    ]
    expected += [(n, "Same", 0) for n in range(30, 45)]
    rows += [
        (
            n,
            f"//tags.example/{n}",
            f"<article><h2>Steps</h2><p>{n}<p>Follow us</article>",
        )
        for n in range(50, 62)
    ]
    expected += [(n, f"Steps\n{n}", 1) for n in range(50, 62)]
    assert_same_rows(
        extract_main_text(make_df(spark, PAGES, rows)).drop("url"), expected
    )


COMMENTS = f'<div id="comments"><h3>Comments</h3><article class="entry"><p>{make_prose("reader", 400)}</article></div>'
SECTIONS = '<section id="related-work"><h2>{head}</h2></section><section id="social-impact"><p>{body}</p></section>'
MISLEADING_LAYOUTS = [
    '<header><h1>Site</h1></header><div class="content has-sidebar"><article>{article}</article></div>{comments}',
    '<header><h1>Site</h1></header><div class="post category-social-media">{article}</div>{comments}',
    '<header><h1>Site</h1></header><div class="sidebar-right"><article>{article}</article></div>',
    '<form action="/"><nav>Menu</nav><article>{article}<form>Subscribe</form></article>{comments}</form>',
    "<form><div>{article}</div></form>",
    f'<article>{SECTIONS}<div class="ad-leaderboard">Buy</div><div class="related-news"><a>More</a></div></article>',
    f'<main>{SECTIONS}</main><div class="newsletter-teaser">Get our letters</div>',
    "<main>{article}<article><h3>Teaser</h3><p>Read this too</p></article></main>",
    '<article>{article}</article><div class="promo-feature"><h2>Offer</h2><p>{body} and more</p></div>',
]


@pytest.mark.parametrize("pages", [1, 30])
@pytest.mark.parametrize(
    "layout", MISLEADING_LAYOUTS, ids=range(len(MISLEADING_LAYOUTS))
)
def test_preserves_article_despite_misleading_attributes_and_wrappers(layout, pages):
    texts = [(f"Story {n}", make_prose(n, 60)) for n in range(pages)]
    outlines = [
        parse_outline(
            layout.format(
                head=heading,
                body=body,
                article=f"<h2>{heading}</h2><p>{body}</p>",
                comments=COMMENTS,
            )
        )
        for heading, body in texts
    ]
    page_counts = Counter(
        digest
        for outline in outlines
        for digest in {subtree.digest for subtree in outline.subtrees}
    )
    assert [
        extract_page_text(outline, page_counts, pages)[0] for outline in outlines
    ] == ["\n".join(text) for text in texts]


def test_extraction_without_semantic_markup_matches_per_host_frequency_reference(spark):
    rng, pages = random.Random(9), []
    for page_id in range(90):
        host = rng.choice(["big"] * 6 + ["small"] * 2 + [f"lone-{page_id}"])
        offer, notice = (f"{label} {rng.randrange(5)}" for label in ("Offer", "Notice"))
        pages.append(
            (
                host,
                [
                    "Welcome",
                    offer,
                    make_prose(page_id, 40),
                    "Tell a friend",
                    make_prose(-1 - page_id, 40),
                    notice,
                ],
            )
        )
    counts = Counter((host, block) for host, blocks in pages for block in blocks)
    expected = [
        "\n".join(block for block in blocks if counts[host, block] < 3)
        for host, blocks in pages
    ]
    rows = [
        (n, f"//{host}/", f"<div>{'</div><div>'.join(blocks)}</div>")
        for n, (host, blocks) in enumerate(pages)
    ]
    assert_same_rows(
        extract_main_text(make_df(spark, PAGES, rows)).select("page_id", "text"),
        enumerate(expected),
    )


def test_removes_section_boilerplate_when_article_has_no_dedicated_container(spark):
    layouts = ["{}", "<div>{}</div>", "<nav>Home</nav><div>Welcome</div><div>{}</div>"]
    rows, expected = [], []
    for site, layout in enumerate(layouts):
        for n in range(12):
            article = [
                make_prose(n, 40),
                *["A much quoted line"] * (n < 4),
                make_prose(-n - 1, 40),
            ]
            body = "<h2>Steps</h2>" + "".join(
                f"<p>{paragraph}</p>" for paragraph in article
            )
            page = f'<div>Menu {n % 3}</div>{body}<p><a href="/">On to {n + 1}</a></p><div>Notice {n % 4}</div>'
            rows.append((100 * site + n, f"//{site}.example/{n}", layout.format(page)))
            expected.append((100 * site + n, "\n".join(["Steps", *article])))
    assert_same_rows(
        extract_main_text(make_df(spark, PAGES, rows)).select("page_id", "text"),
        expected,
    )


def test_near_duplicate_articles_without_semantic_markup_keep_shared_paragraphs():
    article = [make_prose(1, 40), "Updated today", make_prose(2, 40)]
    outline = parse_outline("<div>Menu</div><p>" + "<p>".join(article))
    page_counts = {
        subtree.digest: count
        for subtree, count in zip(outline.subtrees, [30, 3, 1, 3], strict=True)
    }
    assert extract_page_text(outline, page_counts, 100) == ("\n".join(article), 1)


def test_returns_one_row_per_edge_case_row(spark):
    url = "http://a.example/"
    paragraphs = [make_prose(n, 30) for n in range(3000)]
    rows = [
        (1, url, None),
        (2, url, ""),
        (3, None, "<p>a"),
        (None, url, "<p>b"),
        (4, "no host", "c"),
        (5, url, "d"),
    ]
    rows += [(5, url, "d"), (5, url, "e"), (6, url, "<p>".join(paragraphs))]
    expected_texts = ["", "", "a", "b", "c", "d", "d", "e", "\n".join(paragraphs)]
    extracted_df = extract_main_text(
        with_conflicting_columns(make_df(spark, PAGES, rows))
    )
    assert_same_rows(
        extracted_df,
        [(*row[:2], text, 0) for row, text in zip(rows, expected_texts, strict=True)],
    )
    assert extract_main_text(make_df(spark, PAGES, [])).isEmpty()


def test_extracts_exact_article_text_from_sample_corpus(corpus):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    actual = collect_rows(queries.page_texts(corpus.spark, corpus.folder))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in collect_rows(corpus.pages())
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert sum(row[4] for row in actual) > 0
