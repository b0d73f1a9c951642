"""Tests for main-text extraction. The sites and their malformed markup are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from phreatic.llm.dom import parse
from phreatic.llm.page_branches import select_main_text, compute_node_keys
from phreatic.llm.queries import page_main_text
from phreatic.llm.style_tree import (
    StyleTreeSettings,
    extract_main_text,
    compute_node_importance,
)
from phreatic.llm.tables import SCHEMAS
from tests.llm.corpora import generate_text, add_conflicting_columns
from tests.support import assert_same_rows, make_df, read_rows


def extract_single_page_text(html: str) -> str:
    page = parse(html)
    return select_main_text(page, compute_node_keys(page, ""), {}, 0.5, hints=True)


@pytest.mark.parametrize("markup_hints", [False, True])
def test_entropy_detects_boilerplate_without_semantic_markup(spark, markup_hints):
    def build_html(page_id: int) -> str:
        return (
            f"<div class=k><p>{generate_text('welcome', 200)}</p></div>"
            f"<div class=m><h1>{generate_text(-page_id, 4)}</h1><p>{generate_text(page_id, 30)}<p>Stock phrase.</p>"
            f"<div class=q>Seen {page_id} times. {generate_text(('offer', page_id % 2), 9)}</div></div><div class=z>Imprint</div>"
        )

    pages = make_df(
        spark,
        SCHEMAS["pages"],
        [(n, f"http://EXAMPLE.org:80/{n}", build_html(n)) for n in range(1, 21)],
    )
    extracted_df = extract_main_text(
        pages.repartition(3), StyleTreeSettings(markup_hints=markup_hints)
    ).drop("url")
    assert_same_rows(
        extracted_df,
        [
            (n, f"{generate_text(-n, 4)} {generate_text(n, 30)} Stock phrase.")
            for n in range(1, 21)
        ],
    )


def test_detects_rare_template_on_large_host(spark):
    rare_htmls = [
        f"<div class=k>Welcome</div><div class=m>{generate_text(n, 30)}</div><div class=z>Imprint</div>"
        for n in range(2)
    ]
    common_htmls = [
        f"<section>{generate_text(n, 30)}</section>" for n in range(2, 2500)
    ]
    pages = make_df(
        spark,
        SCHEMAS["pages"],
        [
            (n, "//example.org", html)
            for n, html in enumerate(rare_htmls + common_htmls)
        ],
    )
    assert_same_rows(
        extract_main_text(pages).drop("url"),
        [(n, generate_text(n, 30)) for n in range(2500)],
    )


@pytest.mark.parametrize("tag", ["div", "td"])
def test_scores_same_tag_siblings_independently(spark, tag):
    pages = [
        (
            n,
            "//example.org",
            f"<{tag}>Top</{tag}><{tag}>{generate_text(n, 9)}</{tag}><{tag}>End",
        )
        for n in range(5)
    ]
    extracted_df = extract_main_text(make_df(spark, SCHEMAS["pages"], pages)).drop(
        "url"
    )
    assert_same_rows(extracted_df, [(n, generate_text(n, 9)) for n in range(5)])


def test_detects_template_with_deep_nesting_and_many_siblings(spark):
    boxes = "".join(f"<div>Box {letter}</div>" for letter in "abcdefghijkl")
    pages = [
        (
            n,
            "//example.org",
            f"{'<div>' * 70}{boxes}<div>{generate_text(n, 9)}</div><div>Imprint",
        )
        for n in range(5)
    ]
    extracted_df = extract_main_text(make_df(spark, SCHEMAS["pages"], pages)).drop(
        "url"
    )
    assert_same_rows(extracted_df, [(n, generate_text(n, 9)) for n in range(5)])


def test_node_importance_matches_sequential_reference(spark):
    rng = random.Random(6)
    layout_counts = defaultdict(Counter)
    text_counts = defaultdict(Counter)
    node_keys = {}

    def generate_subtree(path: tuple[str, ...]) -> str:
        tags = [
            tag for tag in ("div", "section") if len(path) < 7 and rng.random() < 0.7
        ]
        text = generate_text(rng.randrange(1 + len(path) % 3 * 4), 2)
        layout_counts[path][tuple(tags)] += 1
        text_counts[path][text] += 1
        node_keys[path] = compute_node_keys(
            parse("".join(f"<{tag}>" for tag in path)), "example.org"
        )[-1]
        return text + "".join(
            f"<{tag}>{generate_subtree((*path, tag))}</{tag}>" for tag in tags
        )

    def content_importance(*paths: tuple[str, ...]) -> float:
        text_stats = [
            (len(text) * n, n, layout_counts[path].total())
            for path in paths
            for text, n in text_counts[path].items()
        ]
        return sum(
            size * (1 - math.log(n, max(m, 2))) for size, n, m in text_stats
        ) / sum(size for size, _, _ in text_stats)

    def reference_importance(path: tuple[str, ...]) -> float:
        n_pages = layout_counts[path].total()
        subtree_paths = [other for other in node_keys if other[: len(path)] == path]
        layout_entropy = -sum(
            n / n_pages * math.log(n / n_pages, n_pages)
            for n in layout_counts[path].values()
        )
        weight = 0.9 ** len(layout_counts[path])
        return max(
            (1 - weight) * layout_entropy + weight * content_importance(*subtree_paths),
            *map(content_importance, subtree_paths),
        )

    pages = make_df(
        spark,
        SCHEMAS["pages"],
        [(n, "//example.org", generate_subtree(())) for n in range(12)],
    )
    expected = [
        (key, reference_importance(path))
        for path, key in node_keys.items()
        if layout_counts[path].total() > 1
    ]
    assert_same_rows(
        compute_node_importance(pages).select("node", "importance"), expected, 1e-6
    )


def test_importance_is_one_minus_entropy_across_pages(spark):
    pages = [
        (page_id, "//example.org", f"<h1>{a}</h1><h2>{b}</h2><p>c")
        for page_id, (a, b) in enumerate(zip("wxyz", "aaab"))
    ]
    importance_by_node = dict(
        compute_node_importance(make_df(spark, SCHEMAS["pages"], pages))
        .select("node", "importance")
        .collect()
    )
    actual = [
        importance_by_node[key]
        for key in compute_node_keys(parse(pages[0][2]), "example.org")
    ]
    assert actual == pytest.approx([1, 1, 1 - 0.75 * math.log(3, 4), 0], abs=1e-6)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<title>no</title><script>a='</p>'</script><!-- <p>no --><p>a &lt; b<br>c&nbsp;&#233; < d",
            "a < b c é < d",
        ),
        (
            "<P>un<b>bro</b>ken <a href='>'>link</a><p><b>open<div>next</div>",
            "unbroken link open next",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Body</article>",
            "Title Body",
        ),
        (
            "<article><h1>T</h1><p>B</p><div class='ad-2'>no</div><form>no</form><p hidden>no</article>longer",
            "T B",
        ),
        (
            "<div id=userComments><article><p>A long remark</p></article></div><div><p>Post</div>",
            "Post",
        ),
        ("<form><div class='sidebar-left'><main><p>Post</main></div></form>", "Post"),
        (
            "<div><a href=1>Home</a> | <a href=2>About</a></div><ul><li>one<li>two</ul>",
            "one two",
        ),
        (
            "<div class=c1><h1>T</h1><p>The post</div><div class=c1>goes on</div><div class=c2>no",
            "T The post goes on",
        ),
        (
            "<h2 id=related-work>Related work</h2><pre>x <span class=comment># y</span></pre>",
            "Related work x # y",
        ),
        ("<nav>Only a menu", ""),
        ("<div>" * 5000 + "deep &#" + "1" * 5000, "deep \ufffd"),
        (
            "<div class=content-sidebar-wrap><article><h2>T</h2><p>Body</article><aside>no</aside></div>",
            "T Body",
        ),
        (
            "<aside><article><p>Teaser</article></aside><div><p>The whole post</div>",
            "The whole post",
        ),
        (
            "<p>Shares rose to <span class=share-price>42</span> today.<i hidden>no</i>",
            "Shares rose to 42 today.",
        ),
        (
            "<article><section id=social-security><p>Law</section><div class=share-box><p>no</div></article>",
            "Law",
        ),
        (
            "<header>no</header><article><header><h2>T</h2><p>Lead</header><p>Body</article>",
            "T Lead Body",
        ),
    ],
    ids=range(16),
)
def test_single_page_falls_back_to_markup_hints(html, text):
    assert extract_single_page_text(html) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &;#x",
                "<p",
                "<a href",
                "</a>",
                "<li>",
                "<main>",
                "<!--",
                "<script",
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_single_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    expected = []
    for page in read_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_main_text(spark, data_dir), expected)


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    site_url = "https://example.org/"
    duplicate_pages = [
        (3, "https://copies.example.org", "<h2>Same</h2><p>on every page")
    ] * 3
    pages = [
        (1, site_url, None),
        (2, None, "<p>no site"),
        (None, "?", ""),
        (4, site_url, f"<p>{long_text}"),
        *duplicate_pages,
    ]
    extracted_df = extract_main_text(
        add_conflicting_columns(make_df(spark, SCHEMAS["pages"], pages))
    ).drop("url")
    assert_same_rows(
        extracted_df,
        [
            (1, ""),
            (2, "no site"),
            (None, ""),
            (4, long_text),
            *[(3, "Same on every page")] * 3,
        ],
    )
