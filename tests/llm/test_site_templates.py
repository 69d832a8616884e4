import pyarrow as pa
import pytest

from oncostage.llm.html_blocks import parse_page
from oncostage.llm.main_text import Recurrence, extract_article_text
from oncostage.llm.site_templates import extract_main_text
from tests.llm.samples import generate_text, table, normalize_rows


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def collect_main_texts(spark, rows, **options):
    return {
        row.page_id: row.text
        for row in extract_main_text(pages(spark, rows), **options).collect()
    }


def make_non_semantic_page(*paragraphs, advert=0):
    """Build an HTML page with no semantic markup to identify the article."""
    article = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    header = f"<div>{generate_text('masthead', 90)}</div><div>{generate_text(f'advert {advert}', 9)}</div>"
    promos = f"<div>Offer {advert}</div><p>Sign up for our letter.</p>"
    return f"<body>{header}<div>{article}{promos}</div><div><p>{generate_text('legal', 30)}</p></div>"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<title>T</title><style>p{}</style><script>var t='</p>';</script><!-- c --><p>One",
            "One",
        ),
        ("<p>A &amp;lt; b&nbsp;&#233;&#x1F600; \n\t c&copy</p>", "A &lt; b é😀 c©"),
        (
            "<h1>Head</h1><p><b>Bold<br><p>sp<i>li</i>t<br>line</p>tail",
            "Head\nBold\nsplit line\ntail",
        ),
        (
            "<ul><li>a<li>b<ol><li>c</ol>d</ul><table><tr><td>e<td>f<tr><td>g</table>",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        (
            "<header>H</header><nav>N</nav><p>Text</p><aside>A</aside><form>F</form><footer>E</footer>",
            "Text",
        ),
        (
            "<div class='cookie-notice'>C</div><p>Text<span class=ad>Buy</span></p><p hidden>H</p>",
            "Text",
        ),
        (
            "<div>Outside, and longer</div><article><header><h1>Head</h1></header><p>Text</p></article>",
            "Head\nText",
        ),
        (
            "<article><p>Text</p><div id=comments><article><p>A long reply</p></article></div></article>",
            "Text",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/a>Us</a></div><div><p>See</p><p><a href=/b>this</a></div>",
            "See\nthis",
        ),
        (
            "Hi<div><div><h1>Head</h1></div><div><p>Story</div></div><div><p>Longer reply</div>",
            "Head\nStory",
        ),
        (
            "<div class=sidebar-wrap><main><div><h1>Head</h1><p>Story</div><div>Reply</div></main></div>",
            "Head\nStory",
        ),
        ("<header><h1>Site</h1></header><div><p>Text</p></div>", "Text"),
        (
            "<form><div class='has-sidebar'><p>Text</p><button>Go</button></div></form>",
            "Text",
        ),
        ("<nav><a href=/>Home</a></nav><footer>Only a frame</footer>", ""),
        ("</p></div>1 < 2 <![bogus]> <a", "1 < 2"),
        pytest.param("<div>" * 20_000 + "Deep", "Deep", id="deep"),
    ],
)
def test_extracts_article_text_from_single_page(html, text):
    blocks, runs = parse_page(html)
    assert extract_article_text(blocks, runs, [Recurrence.RARE] * len(blocks)) == (
        text,
        0,
    )


@pytest.mark.parametrize("options", [{}, {"max_broadcast": 0}])
def test_removes_boilerplate_subtrees_per_host(spark, options):
    articles = {
        page_id: [generate_text(page_id, 40), generate_text(-page_id, 30)]
        for page_id in range(1, 25)
    }
    for page_id in range(1, 11):
        articles[page_id].append("A stock sentence of many stories.")
    articles |= {page_id: articles[24] for page_id in range(25, 300)}
    hosts = ["https://news.example", "HTTP://www.News.example:80"]
    rows = [
        (n, f"{hosts[n % 2]}/{n}", make_non_semantic_page(*article, advert=n % 4))
        for n, article in articles.items()
    ]
    quoted_boilerplate = [generate_text("masthead", 90), "Sign up for our letter."]
    rows.append(
        (
            0,
            "https://other.example/",
            "<div>{}</div><div><p>{}</p></div>".format(*quoted_boilerplate),
        )
    )
    expected = {
        page_id: "\n".join(article)
        for page_id, article in (articles | {0: quoted_boilerplate}).items()
    }
    assert collect_main_texts(spark, rows, **options) == expected


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 100_000)
    rows = [
        (1, None, None),
        (2, "not a url", ""),
        (None, None, "<p>No id"),
        (3, "//a.example", f"<p>{long_text}"),
    ]
    rows += [(4, "http://b.example/", "<p>Copy")] * 20
    expected = [
        (page_id, url, (html or "").removeprefix("<p>"), 0)
        for page_id, url, html in rows
    ]
    assert normalize_rows(extract_main_text(pages(spark, rows))) == normalize_rows(
        expected
    )
    assert collect_main_texts(spark, []) == {}
