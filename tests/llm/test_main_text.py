"""All HTML pages in this file, including the intentionally malformed ones, are synthetic test data."""

import html
import random
import re
from collections import Counter

import pytest

from cellarflow.llm import queries
from cellarflow.llm.containers import Page
from cellarflow.llm.main_text import extract_main_text
from tests.llm.support import load, write_corpus
from tests.support import NO_BROADCAST, settings

PAGES_SCHEMA = "page_id long, url string, html string"
BOILERPLATE_HTML = (
    f"<nav><a>no</a></nav><div class=google-ad>{'no ' * 40}</div><aside><h1>no</h1><p>{'no ' * 40}</aside>"
    f"<section id=comments><h2>no</h2><article><p>{'no ' * 200}</article></section><form><p>{'no ' * 200}</form>"
)


def extract_page_lines(markup):
    """Return the main text lines of a single page, without host-level voting."""
    page = Page(markup)
    return page.text_under(page.own_choice()).split("\n") if page.own_choice() else []


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a &amp;amp; <b>b</b>c\n\t&nbsp;d&#x1F600;</p>", ["a &amp; bc d😀"]),
        (
            "<P><b>one<br>two<p>three</b></i><ul><li>four<li>five</ul>six",
            "one two three four five six".split(),
        ),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<head><title>no</title><body><nav>no</nav><header>no</header>yes<aside>no</aside><footer>no",
            ["yes"],
        ),
        (
            '<div class="cookieBanner">no</div><div id=comments><article>no</article></div><p hidden>no<p>yes',
            ["yes"],
        ),
        (
            '<p>a<span class="ad">no</span>b</p><form><p>no</form><div class="has-sidebar lead">c',
            ["ab", "c"],
        ),
        ('<form><div class="sidebar-layout"><main>yes</main>no</div></form>', ["yes"]),
        (
            '<b><div class="ad">no</b>no</div>yes<svg/>!<svg><text>no</text></svg>',
            ["yes!"],
        ),
        ('<ul><li class="ad">no<li>yes</ul><p>cut <a href="x', ["yes", "cut"]),
        (
            "<p>a<ul><li><a>no</a> | <a>no</a><li><a>no</a></ul><p>b<p><a>c</a><p>***",
            ["a", "b", "c", "***"],
        ),
        ("<p><a>a</a>, <a>b</a> and <a>c</a>", ["a, b and c"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000 + "<!--" * 50_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_text_blocks(page, expected):
    assert extract_page_lines(page) == expected


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=story><h1>T</h1>{60}</div><div class=talk>{40}</div>",
        "<div class=story><h1>T</h1><div><div><div><div><div><div><div>{100}",
        "<div class=story>{85}</div><div><div><div><div><div><div><div><div><div>{15}",
        "<div class=story><div>{30}</div><div>{30}</div><section>{40}</section></div>",
        "<h1>Site</h1><div class=story>{90}</div><div><article>{10}</article></div>",
        "<article class=story>{25}</article><div class=talk>{75}</div>",
    ],
)
def test_single_page_detects_article_in_non_semantic_layouts(layout):
    page = re.sub(
        r"\{(\d+)\}", lambda match: f"<p>{'word ' * int(match[1])}</p>", layout
    )
    assert str(Page(page).own_choice()).endswith(".story/")


@pytest.mark.parametrize(
    "opening, is_wrapper",
    [
        ("<form id=page>", True),
        ("<form><div class=content-sidebar-wrap><section id=below-header>", True),
        ("<div id=comments>", False),
        ("<div class=sidebar-ads>", False),
        ("<div class=sidebar hidden>", False),
        ("<aside>", False),
        (f"<p>{'story ' * 20}</p><div class=sidebar>", False),
    ],
)
def test_keeps_article_inside_boilerplate_like_wrapper(opening, is_wrapper):
    page = f"{opening}<nav>no</nav><h1>T</h1><p>{'word ' * 50}</p><div class=sidebar><p>no</p></div>"
    lines = [line for line in extract_page_lines(page) if not line.startswith("story")]
    assert lines == (["T", " ".join(["word"] * 50)] if is_wrapper else [])


@pytest.mark.parametrize("depth", [5, 20_000])
@pytest.mark.parametrize(
    "wrapper", ["<form>", "<div class=content-sidebar-wrap><div class=menu><p>no</div>"]
)
def test_keeps_article_inside_deeply_nested_wrappers(wrapper, depth):
    page = f"{wrapper * depth}<h1>T</h1><p>{'word ' * 50}</p><div class=sidebar><h1>no</h1><p>{'no ' * 100}</p></div>"
    assert extract_page_lines(page) == ["T", " ".join(["word"] * 50)]


@pytest.mark.parametrize(
    "article, expected",
    [
        ('<article class="post comments-open"><h1>T</h1><p>a</p>{}</article>', "T|a"),
        ('<div class="post sponsored"><h1>T</h1><p>a</p>{}</div>', "T|a"),
        (
            "<article><h1>T</h1><div class=widget-container><p>a</p></div>{}</article>",
            "T|a",
        ),
        (
            "<div class=story><h1>T</h1><div class=widget-container><p>a</p></div>{}</div>",
            "T|a",
        ),
        (
            "<div class=content-sidebar-wrap><h2>T</h2><p>a</p><div class=sidebar>no</div>{}</div>",
            "T|a",
        ),
        (
            "<article><section id=social-history><p>a</section><h2 id=related-work>b</h2>{}</article>",
            "a|b",
        ),
        (
            "<article><pre>a <span class=hljs-comment># b</span></pre><p><i class=comment>c</i>{}</article>",
            "a # b|c",
        ),
        (
            "<article><header><h1>T</h1><p>lead</header><p>a</p><footer>no</footer>{}</article>",
            "T|lead|a",
        ),
        (
            "<div class=post><header class=entry-header><h1>T</h1></header><p>all of it</p>{}</div>",
            "T|all of it",
        ),
        (
            "<article><p>a<h2>Sources</h2><ul><li><a>b</a><li><a>c</a><li><a>d</a></ul>{}</article>",
            "a|Sources|b|c|d",
        ),
        (
            "<div><a>no</a> <a>no</a> <a>no</a><p>a<ul><li><a>b</a><li><a>c</a><li><a>d</a></ul></div>",
            "a|b|c|d",
        ),
        (
            "<form id=page><article><p>Just twenty letters.</p>{}</article></form>",
            "Just twenty letters.",
        ),
        (
            "<article><p class=share-price>a<div class=share-tools>no</div><div id=user-comments>no</div></article>",
            "a",
        ),
        (
            "<div class=post><h2>T</h2><div class=entry><p>nearly all of it</div>{}</div>",
            "T|nearly all of it",
        ),
        (
            "<div role=main><div><header><h1>T</h1></header><p>a</p>{}</div></div>",
            "T|a",
        ),
        (
            "<div class=widget-wrap><div class=widget-a><h1>T</h1></div><div class=widget-b>a b c</div></div>",
            "T|a b c",
        ),
        (
            "<div class=sidebar-right><div><h2>T</h2><p>a</p>{}</div><div class=sidebar>no no no</div></div>",
            "T|a",
        ),
        (
            "<main><article><h1>T</h1><p>a</article><article><h3>no</h3><p>no</article></main>",
            "T|a",
        ),
        (
            "<div><div class=head><h2>T</h2></div><div class=body>nearly all of it</div></div>",
            "T|nearly all of it",
        ),
        (
            "<article><table><tr class=header><td class=comment>a<td class=share>5%</table>{}</article>",
            "a|5%",
        ),
        ("<main hidden><h1>no</h1><p>no no no</main><main><p>a</main>", "a"),
        (
            "<article><p>a<div itemprop=comment>no</div><section aria-label=Comments>no</section></article>",
            "a",
        ),
        (
            "<article><p aria-label='Comments on Kant'>a<div aria-label=Advertisement>no</div></article>",
            "a",
        ),
        (
            "<article><p>a<div role=dialog>no</div><div role=search>no</div><h4 class=advert>no</h4></article>",
            "a",
        ),
        (
            "<article><div class=ad data-url=/x/>no</div><p>a<svg width='1'/>b<svg width=1 />c</article>",
            "abc",
        ),
        (
            "<article><p style='backface-visibility:hidden'>a<p style='top:0; VISIBILITY: hidden'>no</article>",
            "a",
        ),
        (
            "<article><blockquote><p>a<footer>b</footer></blockquote><footer>no</footer></article>",
            "a|b",
        ),
    ],
)
def test_extracts_full_article_despite_misleading_markup(article, expected):
    assert extract_page_lines(
        f"<header><h1>no</h1></header>{BOILERPLATE_HTML}{article.format(BOILERPLATE_HTML)}{BOILERPLATE_HTML}"
    ) == expected.split("|")


@pytest.mark.parametrize(
    "above, headline",
    [
        ("<h1>Q &amp; A</h1>", ["Q & A"]),
        ("<div class=hero><h1>Q &amp; A</h1></div><div class=ad>no</div>", ["Q & A"]),
        ("<h1>Site</h1>", []),
        ("<header><div><h1>Q &amp; A</h1></div></header>", []),
    ],
)
def test_distinguishes_headline_above_article_from_site_name(above, headline):
    body = " ".join(["word"] * 50)
    assert extract_page_lines(
        f"<title>Q &amp;\nA | Site</title>{above}<article><p>{body}</article>"
    ) == [*headline, body]


@pytest.mark.parametrize(
    "wrappers, story, teaser",
    [
        ("<div>" * 200, "class=story", "class=teaser"),
        ("", 'class="a b c d story"', 'class="a b c d teaser"'),
        ("", f"class={'x' * 50}-story", f"class={'x' * 50}-teaser"),
        ("<div class=row>", "class=col-md-8", "class=col-md-4"),
        ("", "id=first", "id=second"),
    ],
    ids=["deep", "many classes", "long classes", "columns", "ids"],
)
def test_article_and_sibling_container_have_distinct_paths(wrappers, story, teaser):
    page = f"{wrappers}<div {story}><h1>T</h1><p>{'word ' * 50}</div><div {teaser}><p>{'no ' * 30}</div>"
    assert extract_page_lines(page) == ["T", " ".join(["word"] * 50)]


def test_query_matches_reference_voting_with_multiple_templates_per_host(
    spark, tmp_path
):
    templates = [
        "<div class=row><div class=col-8><p>{0}</div><div class=col-4><p>{1}</div></div>",
        "<form id=page>{2}<p>{0}</p></form><div class=motto>ten letters</div>",
        "<div class=content-sidebar-wrap><div class=story-{3}>{2}<p>{0}</div><div class=box>{1}</div></div>",
        "<table><tr><td class=left>{1}<td class=body>{0}</table>",
    ]
    rng, pages = random.Random(1), []
    for i in range(600):
        story = f"story {i} " * rng.choice([1, 60, 60, 60])
        title = rng.choice(["", *["<h1>T</h1>"] * 4])
        host = "big" if i % 3 else f"h{rng.randrange(30)}"
        pages.append(
            (
                i,
                f"http://{host}.example/",
                rng.choice(templates).format(story, "more " * 9, title, i),
            )
        )
    parsed_pages = [(url, Page(markup)) for _, url, markup in pages]
    votes = Counter((url, page.own_choice().key) for url, page in parsed_pages)
    n_pages = Counter(
        (url, key) for url, page in parsed_pages for key in page.candidates()
    )

    def extract_reference_text(url, page):
        winners = [
            key
            for key in page.candidates()
            if votes[url, key] >= 2 and 2 * votes[url, key] > n_pages[url, key]
        ]
        best_key = min(
            winners,
            key=lambda key: (-votes[url, key], key),
            default=page.own_choice().key,
        )
        return page.text_under(page.paths[best_key])

    actual = sorted(
        queries.page_texts(spark, write_corpus(tmp_path, pages=pages)).collect()
    )
    assert [row.text for row in actual] == [
        extract_reference_text(*page) for page in parsed_pages
    ]
    is_correct = {
        row: f"story {row.page_id}" in row.text and "more" not in row.text
        for row in actual
    }
    assert all(is_correct[row] for row in actual if "big" in row.url) and not all(
        is_correct.values()
    )


def test_ignores_site_header_and_long_form():
    assert not extract_page_lines(
        f"<div class=header><h1>Site</h1><p>A motto</p></div><form><p>{'terms ' * 100}</p></form>"
    )


def test_extracts_articles_from_sample_pages(spark, larger_dir):
    expected = []
    for page in load(larger_dir, "pages").to_pylist():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.split("</?article>", page["html"])[1]),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(
        queries.page_texts(spark, larger_dir).drop("content_path").collect()
    ) == sorted(expected)


def test_host_vote_overrides_incorrect_page_choice(table, no_broadcast):
    def make_page(number, text):
        return f'<div class="p"><div class="s-{number}"><h1>T</h1><div>{text}</div></div><div>{"more " * 8}</div></div>'

    long_text = "word " * 100
    gallery = '<section class="g"><p>caption</p></section>'
    rows = [
        (i, f"https://www.news.example:8080/{i}", make_page(i, long_text))
        for i in range(10, 3010)
    ]
    rows += [
        (1, "http://NEWS.example/brief", make_page(1, "brief")),
        (2, "http://other.example/", make_page(2, "brief")),
    ]
    rows += [
        (3, "http://news.example/a", gallery),
        (4, "http://news.example/b", gallery),
    ]
    rows += [
        (5, "http://news.example/c", f"{gallery}<div>{long_text}</div>"),
        (6, "http://news.example/d", "<td>own</td>"),
    ]
    actual = {
        row.page_id: row
        for row in extract_main_text(table(PAGES_SCHEMA, *rows)).collect()
    }
    assert len(actual) == len(rows) and actual[10].text == f"T\n{long_text.strip()}"
    assert (actual[1].text, actual[1].content_path) == ("T\nbrief", "/div.p/div.s/")
    assert "more" in actual[2].text
    assert [actual[page_id].text for page_id in (3, 5, 6)] == [
        "caption",
        "caption",
        "own",
    ]


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_host_vote_overrides_incorrect_page_choices_for_every_template(
    spark, table, conf
):
    def make_page(name, text):
        return f'<div class="p"><div class="s-{name}"><h1>T</h1><div>{text}</div></div><div>{"more " * 8}</div></div>'

    names = [f"x{first}{second}" for first in "abcdefgh" for second in "abcde"]
    rows = [
        (1, "http://news.example/long", make_page(name, "word " * 100))
        for name in names
    ] * 3
    rows += [
        (None, "http://news.example/brief", make_page(name, name)) for name in names
    ] * 2
    rows += [(2, "http://other.example/brief", make_page(name, name)) for name in names]
    with settings(spark, conf):
        actual = extract_main_text(table(PAGES_SCHEMA, *rows)).collect()
    short_pages = sorted(
        (row.text, row.content_path) for row in actual if row.page_id is None
    )
    assert short_pages == sorted(
        (f"T\n{name}", f"/div.p/div.s-{name}/") for name in names * 2
    )
    assert len(actual) == len(rows) and all(
        ("more" in row.text) == (row.page_id == 2) for row in actual
    )


def test_handles_edge_case_rows_and_column_name_collisions(table):
    long_html = "<article>" + "<p>line</p>" * 50_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "no url", "<nav>menu</nav>"),
        (None, "http://a.example", "text"),
    ] * 2
    rows.append((4, "//", long_html))
    pages = table(
        f"{PAGES_SCHEMA}, host int, winners int, text int",
        *((*row, 1, None, 3) for row in rows),
    )
    actual = sorted(
        (row.page_id or 0, row.text) for row in extract_main_text(pages).collect()
    )
    assert actual == sorted(
        [(0, "text"), (1, ""), (2, ""), (3, "")] * 2
        + [(4, "\n".join(["line"] * 50_000))]
    )
