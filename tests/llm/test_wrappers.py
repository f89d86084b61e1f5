"""Tests for main text extraction on synthetic sites with known article text."""

from random import Random

import pytest

from emberline.llm.alignment import align
from emberline.llm.dom import parse
from emberline.llm.tables import SCHEMAS
from emberline.llm.wrappers import extract_main_text, induce_wrappers
from tests.llm.corpus import collect_by_id, prose, table

# This markup has no semantic hints, so the main text can only be found by comparing pages.
PLAIN_SITE_TEMPLATE = """
<div><p>{notice}</p></div>
<div><h1>{title}</h1><div>{paragraphs}<p>Thanks for reading.</p></div></div>
<div><p>{remark}</p></div>
"""
SEMANTIC_SITE_TEMPLATE = """
<html><head><title>{title}</title><script>var end = "</p>";</script></head><body>
<header><h1>The site</h1></header><nav>{remark}</nav><div class="ad">{remark}</div>
<article><header><h1>{title}</h1></header>{paragraphs}<aside>{remark}</aside>
<ul><li><a href=1>{title}</a><li><a href=2>b</a><li><a href=3>c</a></ul>
<section id="comments"><article><p>{remark}</p></article></section></article>
<form><p>{notice}</p></form><footer>{remark}
"""
# Layouts in which the names or the sizes of the blocks are misleading.
MISLEADING_SITE_TEMPLATES = {
    "grid": "<div class=col-8><h1>{title}</h1>{paragraphs}</div><div class=col-4><p>{remark}</div>",
    "opaque": "<div class=x1><h2>{title}</h2>{paragraphs}</div><div class=x2><p>{remark}</div>",
    "state": "<div class='text has-sidebar'><h2>{title}</h2>{paragraphs}</div><aside>{remark}",
    "topic": "<article class='tag-social category-menu'><h2>{title}</h2>{paragraphs}</article>",
    "own-header": "<div class=post-header><h1>{title}</h1></div><div>{paragraphs}</div>",
    "camel-case": "<article><h1>{title}</h1>{paragraphs}<div id=userComments>{remark}</div>",
    "invisible": "<article><h1>{title}</h1>{paragraphs}<p style='display: none'>{remark}",
    "talkative": "<div><h1>{title}</h1>{paragraphs}</div><div>" + "<p>{remark}" * 20,
}


def make_site_pages(
    template: str, host: str, num_pages: int
) -> list[tuple[str, str, str]]:
    """Return (url, html, main text) tuples. The last page's remark is longer than its article."""
    rng, pages = Random(host), []
    notice = prose(rng, 400)
    for i in range(num_pages):
        title, blocks = prose(rng, 5), [prose(rng, 30) for _ in range(1 + i % 4)]
        remark = prose(rng, 300 if i == num_pages - 1 else 8)
        paragraphs = "".join(f"<p>{block}</p>" for block in blocks)
        html = template.format(
            notice=notice, title=title, paragraphs=paragraphs, remark=remark
        )
        pages.append((f"https://{host}/{i}", html, " ".join([title, *blocks])))
    return pages


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p>a&amp;b &#233;&nbsp;\n c<br>d<b>e<p>f", ["a&b é c de", "f"]),
        ("a<script>if (1<2) '</p>'</script>b<!-- <p> -->c<![odd]>d", ["abcd"]),
        ("</div><ul><li>a<li>b</ul>c<svg><title>x</title></svg>", ["a", "b", "c"]),
        ("<p>a <span class=ad>x<span>y</span>z</span> b</p><p hidden>x", ["a", "b"]),
        ("<form><div class='with-sidebar'><h1>a</h1><p>b</div></form>", ["a", "b"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("<div>" * 5000 + "a<div class=ad>x</div>b" + "<nav>x" * 5000, ["a", "b"]),
    ],
    ids=[
        "references",
        "unseen",
        "unclosed",
        "marked",
        "wrapped",
        "deep",
        "deep furniture",
    ],
)
def test_parses_malformed_html_like_a_browser(html, expected):
    tree, texts = parse(html)
    assert [texts[node] for node in tree.prose()] == expected


def test_alignment_preserves_order_and_prefers_matching_text():
    page, page_texts = parse("<div><p>new<p>more<p>end</div><h2>late</h2>")
    template, template_texts = parse("<h2>early</h2><div><p>old<p>end</div>")
    slot_by_node = align(page, template)
    pairs = {
        text: template_texts.get(slot_by_node.get(node))
        for node, text in page_texts.items()
    }
    assert pairs == {"new": "old", "more": None, "end": "end", "late": None}


def test_extracts_exact_article_text_from_each_page(spark):
    long_blocks = [f"block {i}" for i in range(5000)]
    single_page_site = make_site_pages(SEMANTIC_SITE_TEMPLATE, "lone.example", 1)
    cases = [
        *make_site_pages(PLAIN_SITE_TEMPLATE, "plain.example", 8),
        *make_site_pages(SEMANTIC_SITE_TEMPLATE, "marked.example", 5),
        *make_site_pages(SEMANTIC_SITE_TEMPLATE, "both.example", 6),
        *make_site_pages(PLAIN_SITE_TEMPLATE, "both.example", 5),
        *single_page_site * 5,
        (None, *single_page_site[0][1:]),
        ("not a url", "just 😀 text", "just 😀 text"),
        (
            "//parts.example",
            "<div class=part><p>a</div><div class=part><p>b c</div>",
            "a b c",
        ),
        (
            "//titles.example",
            "<h1>The site</h1><article><h1>a</h1><p>b</article>",
            "a b",
        ),
        ("https://plain.example/null", None, ""),
        ("https://plain.example/empty", "", ""),
        ("https://marked.example/bare", "<nav>a</nav><article></article>", ""),
        (
            "//marked.example/long",
            "<article><p>" + "<p>".join(long_blocks),
            " ".join(long_blocks),
        ),
    ]
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    pages = table(spark, SCHEMAS["pages"], [*rows, rows[0], (None, None, None)])
    expected = [
        (page_id, url, text, len(text)) for page_id, (url, _, text) in enumerate(cases)
    ]
    expected += [expected[0], (None, None, "", 0)]
    actual = map(tuple, extract_main_text(pages, induce_wrappers(pages)).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def find_mismatched_urls(spark, cases: list[tuple[str, str, str]]) -> list[str]:
    """Return the URLs in `cases` whose extracted text differs from the expected main text."""
    pages = table(spark, SCHEMAS["pages"], [(0, url, html) for url, html, _ in cases])
    by_url = collect_by_id(extract_main_text(pages, induce_wrappers(pages)), "url")
    return [url for url, _, text in cases if by_url[url].text != text]


def test_extracts_main_text_from_misleading_layouts(spark):
    cases = [
        page
        for host, template in MISLEADING_SITE_TEMPLATES.items()
        for page in make_site_pages(template, host, 12)
    ]
    assert find_mismatched_urls(spark, cases) == []


def test_article_repeated_across_host_is_not_treated_as_boilerplate(spark):
    rng, cases = Random(0), []
    title, body = prose(rng, 5), prose(rng, 100)
    for i in range(30):
        unique_text = prose(rng, 6)
        article = f"<h1>{title}</h1><p>{body}"
        revised = f"{title} {body} {unique_text}"
        cases += [
            (
                f"//revised/{i}",
                f"<article>{article}<p>{unique_text}</article>",
                revised,
            ),
            (
                f"//unmarked/{i}",
                f"<div><p>Welcome</div><div>{article}<p>{unique_text}</div>",
                revised,
            ),
            (
                f"//rotating/{i}",
                f"<div><p>{unique_text}</div><article>{article}",
                f"{title} {body}",
            ),
        ]
    assert find_mismatched_urls(spark, cases) == []


def test_outlier_vote_does_not_outweigh_pages_with_no_matching_slot(spark):
    template = (
        "<div class='{title}'><h2>{title}</h2>{paragraphs}</div><div><p>{remark}</div>"
    )
    *regular_pages, outlier = make_site_pages(template, "ever-new-names", 12)
    assert set(find_mismatched_urls(spark, [*regular_pages, outlier])) <= {outlier[0]}


def test_induces_wrapper_for_each_layout_with_enough_pages(spark):
    cases = []
    for layout in range(7):
        template = PLAIN_SITE_TEMPLATE.replace("<div>", f"<div class=style-{layout}>")
        cases += make_site_pages(template, f"large.example/{layout}", 12 - layout)
    assert find_mismatched_urls(spark, cases) == []


def test_rare_layout_keeps_body_and_drops_host_boilerplate(spark):
    boilerplate = f"<div><p>{prose(Random(0), 400)}</p></div>"
    common_template = (
        boilerplate + "<div class=content><h1>{title}</h1>{paragraphs}</div>"
    )
    semantic_template = (
        boilerplate
        + "<div class=content><h1>{title}</h1></div><article>{paragraphs}</article>"
    )
    cases = [
        *make_site_pages(common_template, "large.example/common", 8),
        *make_site_pages(semantic_template, "large.example/marked", 2),
        *make_site_pages(
            semantic_template.replace("article", "section"), "large.example/plain", 1
        ),
    ]
    assert find_mismatched_urls(spark, cases) == []


def test_empty_input_returns_no_rows(spark):
    pages = table(spark, SCHEMAS["pages"], [])
    assert extract_main_text(pages, induce_wrappers(pages)).collect() == []
