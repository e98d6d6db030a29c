"""Test main text extraction based on HTML markup and per-host template detection. All pages are synthetic."""

import html
import re

import pyarrow
import pytest
from hypothesis import given, settings, strategies

from deskmart.llm.main_text import main_text, read_page
from deskmart.llm.queries import page_texts
from deskmart.llm.site_templates import extract_main_text
from tests.llm.support import generate_text, read_table_rows, add_conflicting_columns
from tests.support import assert_same_rows, collect_by_key, records

BLOCK_EXTRACTION_CASES = {
    "<p>One <b>bo</b>ld\n\t word<br>more<p>Two": ["One bold word more", "Two"],
    "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy 1 < 2": [
        "<p> &amp; é😀 © 1 < 2"
    ],
    "<head><title>T</title><style>p{}</style><script>x='</p><p>'</SCRIPT></head><!-- <p>no -->Yes": [
        "Yes"
    ],
    "<p title='a > b' data-x=\"it's\">Yes</p></div></p>": ["Yes"],
    "<header>Site</header><nav>Home</nav><p>Yes</p><aside>See</aside><form>Find</form><footer>©": [
        "Yes"
    ],
    "<div class='cookie-bar'>No</div><div id=leftSidebar>No</div><div class='shadow has-ads'>Yes</div>": [
        "Yes"
    ],
    "<ul><li><a href=a>Home</a><li><a href=b>News</a></ul><p>See <a href=c>it</a> today": [
        "See it today"
    ],
    "Out<article><header><h1>Head</h1></header><ul><li>A<li>B</ul>Tail<footer>By</footer></article>": [
        "Head",
        "A",
        "B",
        "Tail",
    ],
    "<main><p>Yes</p><section id=comments><article>A long, long comment</article></section></main>": [
        "Yes"
    ],
    "<article><h1>Head</h1><p>The story</p></article><article><h2>Teaser</h2></article>": [
        "Head",
        "The story",
    ],
    "<form><div class='sidebar-layout'><h1>Head</h1><p>The story</div></form>": [
        "Head",
        "The story",
    ],
    "<p>A <span class=ad>n<span>o</span>!</span>b<button>No</button><svg><text>No</text></svg> c": [
        "A b c"
    ],
    "<p hidden>No<p style='display: none'>No<table><tr><td>1<td>2<tr><td>3</table>": [
        "1",
        "2",
        "3",
    ],
    "<p>Yes<script>never closed <p>No": ["Yes"],
}


def pages(spark, rows):
    schema = pyarrow.schema({"page_id": "int64", "url": "string", "html": "string"})
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
    )


def extract_page_texts(spark, urls_and_pages) -> list[str]:
    rows = [(page_id, *page) for page_id, page in enumerate(urls_and_pages)]
    return [
        text
        for _, text in sorted(
            collect_by_key(
                extract_main_text(pages(spark, rows)), "page_id", "text"
            ).items()
        )
    ]


def make_non_semantic_page(article: str, page_number: int = 0) -> str:
    """Build a page whose boilerplate cannot be identified from its markup alone."""
    return f"<div id=x{page_number}><div>{generate_text(80, 100)}</div></div><div><p>{article}</p><div>Tell a friend</div></div>"


@pytest.mark.parametrize("page", BLOCK_EXTRACTION_CASES)
def test_extracts_blocks_without_site_template(page):
    assert main_text(read_page(page))[0].split("\n\n") == BLOCK_EXTRACTION_CASES[page]


@pytest.mark.parametrize(
    "fragment",
    ["<div>", "<ul><li>", "<article>", "<a b='", "<!--", "<", "</p>", "<b class=ad>"],
)
def test_parses_deeply_nested_or_unclosed_markup_in_one_pass(fragment):
    assert main_text(read_page("<p>Yes</p>" + fragment * 50_000))[0].startswith("Yes")


@settings(deadline=None)
@given(
    strategies.lists(
        strategies.sampled_from(
            re.findall(r"<[^>]*>|[^<]+", "".join(BLOCK_EXTRACTION_CASES))
            + list("<>'=&#/")
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text, _ = main_text(read_page("".join(fragments)))
    assert all(
        block and block == " ".join(block.split())
        for block in text.split("\n\n")
        if text
    )


def test_template_removal_is_scoped_to_host(any_spark):
    articles = [generate_text(20, seed) for seed in range(8)]
    site_pages = [
        (f"https://Shop.example:8080/{n}", make_non_semantic_page(article, n))
        for n, article in enumerate(articles)
    ]
    *site_texts, other_host_text = extract_page_texts(
        any_spark,
        [*site_pages, ("http://other.example/", make_non_semantic_page("Alone"))],
    )
    assert site_texts == articles
    assert other_host_text == f"{generate_text(80, 100)}\n\nAlone\n\nTell a friend"


def test_duplicate_pages_are_not_detected_as_template(spark):
    urls = [f"http://a.example/?session={n}" for n in range(30)]
    assert (
        extract_page_texts(spark, [(url, "<p>One</p><div>Two</div>") for url in urls])
        == ["One\n\nTwo"] * 30
    )


def test_keeps_frequent_passage_but_removes_line_shared_by_all_articles(spark):
    articles = [
        [generate_text(10, seed), *["A much-quoted passage."] * (seed % 2)]
        for seed in range(20)
    ]
    site_pages = [
        ("http://a.example/", f"<article><p>{'<p>'.join(blocks)}<p>Like us!</article>")
        for blocks in articles
    ]
    assert extract_page_texts(spark, site_pages) == [
        "\n\n".join(blocks) for blocks in articles
    ]


def test_extracts_articles_from_sample_data(spark, sample_dir):
    actual = collect_by_key(
        page_texts(spark, sample_dir), "page_id", "url", "text", "n_chars"
    )
    for page in read_table_rows(sample_dir, "pages"):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        assert actual[page["page_id"]] == (page["url"], text, len(text))


def test_handles_edge_case_pages(spark):
    long_text = generate_text(50_000, 1)
    cases = [
        (1, "http://a.example", None, ""),
        (2, "no url at all %", "", ""),
        (3, "http://a.example", f"<p>{long_text}", long_text),
        (4, "http://a.example", f"&#{'9' * 5000};", "�"),
        *[(None, None, "<p>😀\0", "😀\0")] * 2,
    ]
    result_df = extract_main_text(add_conflicting_columns(pages(spark, cases))).drop(
        "n_template_subtrees"
    )
    expected = [
        {"page_id": page_id, "url": url, "text": text, "n_chars": len(text)}
        for page_id, url, _, text in cases
    ]
    assert_same_rows(records(result_df), expected)


def test_handles_empty_input(spark):
    assert extract_page_texts(spark, []) == []
