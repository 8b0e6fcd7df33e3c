import time

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    PAGES_SCHEMA,
    collect_by_id,
    generate_text,
    table,
    with_conflicting_columns,
)
from tieout.llm.html_outline import outline
from tieout.llm.site_templates import extract_main_text, main_text

ARTICLE_TEXT = generate_text("story", 60)


def make_non_semantic_page(page_number: int, *paragraphs: str) -> str:
    """Build an HTML page with no semantic markup and one of four rotating ads."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div><a href='/?from={page_number}'>Home</a> <a href='/shop'>Shop</a></div>"
        f"<div class='x1'>{generate_text(('advert', page_number % 4), 8)}</div>"
        f"<div>{body}<p>Thanks for reading</p></div><div>Imprint</div>"
    )


def extract_texts(spark, pages: list[tuple[str, str]]) -> list[str]:
    rows = [(n, f"https://{host}/{n}", html) for n, (host, html) in enumerate(pages)]
    rows_by_id = collect_by_id(extract_main_text(table(spark, PAGES_SCHEMA, rows)))
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())
    return [rows_by_id[doc_id].text for doc_id in range(len(pages))]


def test_removes_boilerplate_only_on_host_where_it_repeats(any_spark):
    articles = [generate_text(seed, 60) for seed in range(80)]
    pages = [
        ("big.test", make_non_semantic_page(n, article))
        for n, article in enumerate(articles)
    ]
    *big_host_texts, small_host_text = extract_texts(
        any_spark, [*pages, ("small.test", make_non_semantic_page(0, ARTICLE_TEXT))]
    )
    assert big_host_texts == articles
    assert small_host_text.startswith("Home Shop\n") and small_host_text.endswith(
        "Thanks for reading\nImprint"
    )


def test_removes_template_of_each_host_layout(any_spark):
    layouts = ["a"] * 12 + ["b"] * 12 + ["c"] * 3
    articles = [generate_text(seed, 60) for seed in range(len(layouts))]
    pages = [
        f"<div class='{layout}1'>Start of {layout}</div><div><p>{article}</p></div>"
        f"<div class='{layout}2'>Imprint of {layout}</div>"
        for layout, article in zip(layouts, articles)
    ]
    assert extract_texts(any_spark, [("a.test", page) for page in pages]) == articles


def test_keeps_repeated_quote_in_rare_slot(spark):
    articles = [[generate_text(n, 60), *["Well said"] * (n < 3)] for n in range(20)]
    pages = [
        ("a.test", f"<div><p>{'<blockquote>'.join(lines)}</div>") for lines in articles
    ]
    assert extract_texts(spark, pages) == ["\n".join(lines) for lines in articles]


def test_keeps_repeated_article_in_dedicated_slot(spark):
    articles = [generate_text(n, 60) for n in range(20)]
    pages = [f"<div>{article}</div>" for article in articles]
    pages += [f"<div class='post-7'>{ARTICLE_TEXT}</div><p>Page {n}" for n in range(3)]
    expected = articles + [f"{ARTICLE_TEXT}\nPage {n}" for n in range(3)]
    assert extract_texts(spark, [("a.test", page) for page in pages]) == expected


def test_keeps_duplicate_articles_and_common_lines(spark):
    articles = [[ARTICLE_TEXT]] * 10 + [
        [generate_text(n, 60), "A common line"] for n in range(8)
    ]
    articles += [[generate_text(-n, 60)] for n in range(1, 13)]
    pages = [
        ("a.test", make_non_semantic_page(n, *article))
        for n, article in enumerate(articles)
    ]
    mirrors = [("mirror.test", f"<div><p>{ARTICLE_TEXT}</p></div>")] * 20
    assert extract_texts(spark, pages + mirrors) == [
        *map("\n".join, articles),
        *[ARTICLE_TEXT] * 20,
    ]


def test_removes_text_in_article_tag_only_if_on_nearly_all_pages(spark):
    articles = [
        [generate_text(n, 30), *["Often said"] * (n % 4 > 0)] for n in range(20)
    ]
    pages = [
        (
            "a.test",
            f"<article><p>{'<p>'.join(lines)}<div>Tell your friends</div></article>",
        )
        for lines in articles
    ]
    assert extract_texts(spark, pages) == ["\n".join(lines) for lines in articles]


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<title>t</title><script>a='</p>x'</script><style>p{}</style><!-- <p>c -->a",
            "a",
        ),
        ("<p> a \n\t b<b>c</b>  d <p><i>e<br>f</p>g", "a bc d\ne\nf\ng"),
        (
            "<p>&amp;lt; &eacute;&#233;&#xE9; &lt;b&gt; 1 < 2 &bogus;",
            "&lt; ééé <b> 1 < 2 &bogus;",
        ),
        ("<P title='a>b' data-x=\">\">one</P></div></p><p>&nbsp;</p>", "one"),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        ("<nav>a</nav><header>b</header><p>c<button>d</button></p><form>e</form>", "c"),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e</p><div style='display: none'>f</div>",
            "ae",
        ),
        (
            "<div class='cookie-bar'>a</div><div class='shadow'>b</div><ol id=comments>c</ol>",
            "b",
        ),
        (
            "<div>a</div><main><article><p>long story</p><aside>c</aside></article>d",
            "long story",
        ),
        (
            "<article><header><h1>Title</h1><p>by me</p></header>text<footer>tags",
            "Title\ntext",
        ),
        (f"<article>{ARTICLE_TEXT}</article><article>teaser</article>", ARTICLE_TEXT),
        (
            f"<article>a story</article><div class=comments><article>{ARTICLE_TEXT}</article>",
            "a story",
        ),
        (
            f"<form><div class='has-sidebar'><h1>T</h1>{ARTICLE_TEXT}<aside>b</aside>",
            f"T\n{ARTICLE_TEXT}",
        ),
        (
            "<nav>a</nav><div class='sidebar-left'><main>b</main><aside>c</aside></div>",
            "b",
        ),
        (f"<nav>a</nav><div class='comments'><p>{ARTICLE_TEXT}</p></div>", ""),
        (
            f"<article><h1>Brief</h1></article><div id=comments>{ARTICLE_TEXT}</div>",
            "Brief",
        ),
        ("<p>cut off <a href='", "cut off"),
    ],
)
def test_extracts_main_text_from_markup_alone(html, text):
    assert main_text(outline(html)) == text


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<article>x",
        "<header>x",
        "</p>",
        "<!--",
        "<a b='",
        "<",
        "<script ",
        "1",
    ],
)
def test_pathological_markup_parses_in_linear_time(piece):
    start = time.process_time()
    main_text(outline("&#" + piece * 40_000))
    assert time.process_time() - start < 10


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "https://a.test/", None),
        (2, None, "<p>no address</p>"),
        (None, "no scheme", ""),
        *[(3, "https://a.test/", "<p>twice</p>")] * 2,
        (4, "https://a.test/long", f"<p>{LONG_TEXT}</p>"),
    ]
    actual = extract_main_text(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, rows))
    ).collect()
    texts = ["", "no address", "", "twice", "twice", LONG_TEXT]
    expected = [(*row[:2], text) for row, text in zip(rows, texts)]
    assert sorted((row[:3] for row in actual), key=str) == sorted(expected, key=str)
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).isEmpty()
