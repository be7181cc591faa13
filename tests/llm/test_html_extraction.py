import re
from html import unescape
from itertools import product
from random import Random

import numpy as np
import pytest

from stressledger.llm import jobs
from stressledger.llm.crf import LinearChainCrf, compute_pairwise_marginals
from stressledger.llm.html_blocks import parse_page
from stressledger.llm.html_examples import generate_synthetic_pages
from stressledger.llm.html_extraction import (
    default_extractor,
    extract_main_text,
    fit_extractor,
    extract_page_text,
)
from stressledger.sources.tables import create_local_dataframe
from tests.llm.corpus import generate_text, read_table_rows

# Synthetic test pages, written independently of the extractor's training data.
TITLE = "A day at the river"
FIRST = generate_text(1, 60)
SECOND = generate_text(2, 35)
ASIDE = generate_text(3, 45)
NAV_LINKS = (
    '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About us</a>'
)
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>The Paper</h1><nav>{NAV_LINKS}</nav></header><main><article>{ARTICLE}
        </article><section id="comments"><h2>3 replies</h2><article><p>{ASIDE * 4}</p></article>
        </section></main><aside><p>{ASIDE}</p></aside><footer><p>&copy; 2020</p></footer>""",
    "classes": f"""<div id="cookieBar"><p>{ASIDE}</p><button>OK</button></div>
        <div class="top-nav">{NAV_LINKS}</div><div class="content-sidebar-wrap"><div class="post">
        {ARTICLE}</div><div class="sidebar"><h3>More</h3><p>{ASIDE}</p></div></div>
        <div class="site-footer">{ASIDE}</div>""",
    "bare": f"<div>{NAV_LINKS}</div><div>{ARTICLE}</div><div>&copy; 2020 The Paper {NAV_LINKS}</div>",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{ARTICLE}<tr><td>All rights reserved.</table>",
    "interrupted": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>
        <div class="ad-slot">{ASIDE}</div><form><p>Get our letter.</p><input></form>
        <p>{SECOND}</p><div class="share">{NAV_LINKS}</div></article>""",
    "inside a form": f'<form id="page"><nav>{NAV_LINKS}</nav><div id="story">{ARTICLE}</div></form>',
    "nothing else": ARTICLE,
}


def extract_block_texts(html: str) -> list[str]:
    return [block.text for block in parse_page(html)[0]]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b>\n <i>c</i><br>d<p>e", ["ab c d", "e"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&nbsp;x", ["<b> &amp; éé x"]),
        ("&nope; 1 < 2", ["&nope; 1 < 2"]),
        ('<p>a<script>x="</p><p>no"</script><!-- <p>no -->b<style>p{}</style>', ["ab"]),
        ('<div title="a > b">a<DIV>b</div>c</div></div></b>d', list("abcd")),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        (
            '<p hidden>no</p><p style="display: none">no<p><svg><text>no</text></svg>yes',
            ["yes"],
        ),
        ("<title>no</title><p>cut off <a href='", ["cut off"]),
        ("<p>a<script>never closed <p>no", ["a"]),
    ],
)
def test_parses_visible_text_blocks_from_malformed_html(html, blocks):
    assert extract_block_texts(html) == blocks


@pytest.mark.parametrize(
    "junk", ["<div>", "</div>", "<b>x", "<", '<a x="', "<!--", "&#1", "1"]
)
def test_handles_long_pathological_input(junk):
    assert isinstance(extract_page_text(f"&#{junk * 50_000}", default_extractor()), str)


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(30):
        emissions = rng.normal(size=6)
        transitions = rng.normal(size=(2, 2, 2))
        edge_types = rng.integers(2, size=6)
        scores = transitions[edge_types] + emissions[:, None, None] * np.array([0, 1])
        paths = {
            labels: (np.arange(6), [0, *labels[:-1]], list(labels))
            for labels in product((0, 1), repeat=6)
        }
        crf = LinearChainCrf(
            dict(zip("abcdef", emissions.tolist())), transitions.tolist()
        )
        best_labels = max(paths, key=lambda labels: scores[paths[labels]].sum())
        assert crf.decode(list(zip("abcdef", edge_types))) == list(best_labels)
        expected = np.zeros_like(scores)
        for path in paths.values():
            expected[path] += np.exp(scores[path].sum())
        actual = compute_pairwise_marginals(
            np.concatenate([scores[:2], scores]), np.array([2, 6])
        )[2:]
        assert actual == pytest.approx(expected / expected[0].sum())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout], default_extractor()).split("\n\n") == [
        TITLE,
        FIRST,
        SECOND,
    ]


def test_page_without_article_returns_empty_text():
    assert (
        extract_page_text(
            f"<nav>{NAV_LINKS}</nav><footer>{ASIDE}</footer>", default_extractor()
        )
        == ""
    )


def test_exact_match_accuracy_on_held_out_pages():
    pages = list(generate_synthetic_pages(300, seed=1))
    assert (
        sum(
            extract_page_text(html, default_extractor()) == text for html, text in pages
        )
        >= 285
    )


def test_fit_extractor_learns_from_training_labels(spark):
    def make_labeled_page(seed: int) -> tuple[str, str]:
        quote = generate_text(-seed, Random(seed).randint(5, 30))
        return (
            f"<article><p>{generate_text(seed, 50)}</p></article><aside>{quote}</aside>",
            quote,
        )

    pages = [*map(make_labeled_page, range(1, 30)), (None, None)]
    extractor = fit_extractor(
        create_local_dataframe(spark, pages, "html string, text string")
    )
    html, quote = make_labeled_page(99)
    assert extract_page_text(html, extractor) == quote


def test_page_texts_extracts_article_from_each_sample_page(spark, sample_dir):
    def extract_article(html: str) -> str:
        article_html = html[html.index("<article>") : html.index("</article>")]
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1)>", article_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert sorted(jobs.page_texts(spark, sample_dir).collect()) == sorted(expected)


def test_handles_edge_case_rows_and_overwrites_existing_text_column(spark):
    paragraphs = [generate_text(seed, 30) for seed in range(3_000)]
    pages = [None, "", ARTICLE, ARTICLE, f"<article><p>{'<p>'.join(paragraphs)}"]
    df = create_local_dataframe(
        spark, [(html, 0) for html in pages], "html string, text int"
    )
    actual = [row.text for row in extract_main_text(df, default_extractor()).collect()]
    assert actual == [
        "",
        "",
        *[f"{TITLE}\n\n{FIRST}\n\n{SECOND}"] * 2,
        "\n\n".join(paragraphs),
    ]


@pytest.mark.parametrize(
    ("opening", "is_kept"),
    [
        ('div id="disqus_thread"', False),
        ('div aria-label="Advertisement"', False),
        ('div aria-hidden="true"', False),
        ('ins class="adsbygoogle"', False),
        ('div class="usercomments"', False),
        ('div data-ad-slot="1"', False),
        ('div data-testid="newsletter-box"', False),
        ('div class="werbung"', False),
        ("cookie-banner", False),
        ("button", False),
        ('div class="commentary"', True),
        ('div data-address="1"', True),
        ('section aria-label="A social history of the bridge"', True),
    ],
)
def test_filters_boilerplate_inside_article_by_tag_and_attributes(opening, is_kept):
    blocks = [
        "Bridge closed",
        generate_text(1, 30),
        generate_text(2, 25),
        generate_text(3, 15),
    ]
    html = "<article><h1>{}</h1><p>{}</p><p>{}</p><{opening}>{}</article>"
    actual = extract_page_text(
        html.format(*blocks, opening=opening), default_extractor()
    )
    assert actual == "\n\n".join(blocks if is_kept else blocks[:-1])
