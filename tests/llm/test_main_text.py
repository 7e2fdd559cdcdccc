"""Tests for main text extraction on handwritten pages that are not in the training data."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from quotelake.llm.decision_tree import fit_tree
from quotelake.llm.labelled_pages import generate_seed_pages
from quotelake.llm.main_text import extract_main_text, train_block_classifier
from quotelake.llm.text_blocks import FEATURES, text_blocks
from tests.llm.support import make_df, random_text, row_multiset, with_clashing_columns

# All pages in this file are synthetic test data.
FIRST = random_text(1, 70)
SECOND = random_text(2, 45)
CHATTER = random_text(3, 55)
STORY = f"<h1>Rain &amp; shine</h1><p>{FIRST}</p><h2>Later</h2><p>{SECOND}</p><p>The end.</p>"
STORY_TEXT = f"Rain & shine\n{FIRST}\nLater\n{SECOND}\nThe end."
LINKS = "".join(f"<li><a href='/{n}'>Topic {n}</a>" for n in range(5))
LAYOUTS = {
    "semantic": f"""<header><p>The Daily</p><nav><ul>{LINKS}</ul></nav></header>
        <main><article>{STORY}<footer>Filed under weather</footer></article>
        <section id=comments><article><p>{CHATTER}</p></article></section></main>
        <aside><p>{CHATTER}</p></aside><footer>&copy; 2020</footer>""",
    "named": f"""<div class="cookieBanner">{CHATTER}</div><div class="page has-sidebar">
        <div class="entry-content">{STORY}<div class='ad slot'>{CHATTER}</div></div>
        <div id="sidebar"><p>{CHATTER}</p></div></div><div class="site_footer">Imprint</div>""",
    "anonymous": f"""<div class=a1><ul>{LINKS}</ul></div><div class=b2><p>We use biscuits.</p></div>
        <div class=c3>{STORY}</div><div><h3>2 remarks</h3><div><a href=u>kim</a> wrote<p>{CHATTER}
        </p></div></div><div class=d4>All rights reserved</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td>{STORY}<tr><td>Last changed in May</table>""",
    "in a form": f"""<form><nav><ul>{LINKS}</ul></nav><article>{STORY}</article></form>
        <form><p>{CHATTER}</p><button>Join</button></form>""",
    "open link": f"<nav><a href=/>Home</nav><article><a name=top>{STORY}</article>",
    "titled header": f"""<header><h1>The Daily</h1></header><article>
        {STORY.replace("<h1>", "<header><h1>").replace("</h1>", "</h1></header><div>")}</div>""",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_classifier(generate_seed_pages(spark))


def extract_text(tree, html):
    texts, features = text_blocks(html)
    return "\n".join(text for text, keep in zip(texts, tree.predict(features)) if keep)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(tree, layout):
    assert extract_text(tree, LAYOUTS[layout]) == STORY_TEXT


@pytest.mark.parametrize(
    "html",
    [
        "<div><h1 class='post-title'>A rather long title</h1><p>Short.</p></div>",
        "<div class=post><div class=post-top><h1>A rather long title</h1></div><div><p>Short.",
        f"<main><div>{CHATTER}</div><article><h1>A rather long title</h1><p>Short.</article>",
    ],
    ids=["named title", "title in a box", "long notice"],
)
def test_prefers_short_article_over_boilerplate(tree, html):
    assert (
        extract_text(tree, f"<ul>{LINKS}</ul>{html}") == "A rather long title\nShort."
    )


def test_blocks_contain_only_visible_text():
    html = """<!DOCTYPE html><title>a</title><style>p{}</style><SCRIPT>x="</p>"</SCRIPT>
        <p title="a > b"> un<b>bro</b>ken &lt;i&gt; &#233;&eacute;\n 1 < 2 <!-- <p>no -->end<br>two
        <div hidden><p>no</p></div><svg/><select><option>no</select>
        <p><a href=x>go</a> on<p>cut <a"""
    texts, features = text_blocks(html)
    assert texts == ["unbroken <i> éé 1 < 2 end", "two", "go on", "cut"]
    block = dict(zip(FEATURES, features[2]))
    assert [block[name] for name in FEATURES[:6]] == [2, 0.5, 1, 0, 1, 0]


def test_handles_edge_case_rows(spark, tree):
    long_html = "".join(f"<p>{random_text(n, 30)}" for n in range(5000))
    cases = {
        None: "",
        "": "",
        f"<nav><ul>{LINKS}</ul></nav>": "",
        "<script>" + "<" * 100_000: "",
        "<div>" * 20_000 + STORY: STORY_TEXT,
        f"<article>{long_html}": "\n".join(random_text(n, 30) for n in range(5000)),
        FIRST: FIRST,
    }
    rows = [(None, None, html) for html in cases] * 2
    pages = with_clashing_columns(
        make_df(spark, rows, page_id="int64", url="string", html="string")
    )
    actual = row_multiset(extract_main_text(pages, tree), "page_id", "url", "text")
    assert actual == Counter((None, None, cases[html]) for *_, html in rows)
    assert extract_main_text(pages.limit(0), tree).collect() == []


def test_trains_classifier_on_custom_labels(spark):
    rows = [
        (f"<h1>title {n}</h1><p>{random_text(n, 30)}", f"title {n}") for n in range(40)
    ]
    labelled_df = make_df(
        spark, [*rows, (None, None)], html="string", main_text="string"
    )
    title_classifier = train_block_classifier(labelled_df)
    assert (
        extract_text(title_classifier, f"<h1>Only this</h1><p>{FIRST}") == "Only this"
    )
    assert (
        extract_text(train_block_classifier(labelled_df.limit(0)), "<p>a<p>b") == "a\nb"
    )


def test_decision_tree_learns_rule_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    true_labels = (features[:, 0] > 0.3) & (features[:, 2] <= 0.6)
    noisy_labels = true_labels ^ (rng.random(4000) < 0.05)
    model = fit_tree(features[:3000], noisy_labels[:3000], max_depth=4, min_leaf=20)
    assert (model.predict(features[3000:]) == true_labels[3000:]).mean() > 0.98
