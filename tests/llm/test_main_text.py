"""Tests for main-text extraction on stored pages and on synthetic layouts unseen in training."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfstar.llm.jobs import page_main_texts, read
from shelfstar.llm.main_text import (
    Extractor,
    find_max_subarray,
    fit_extractor,
    build_weak_labels,
)
from tests.llm.support import (
    preserves_colliding_columns,
    prose,
    read_stored_rows,
    with_colliding_columns,
)

FIRST = prose(1, 70)
SECOND = prose(2, 50)
CHATTER = prose(3, 25)
MENU = "<ul>" + '<li><a href="/">Home page</a>' * 5 + "</ul>"
BODY = (
    f"<h1>Title</h1><p>{FIRST}</p><h2>Fish &amp;\n chips</h2><ul><li>one<li>t<b>w</b>o</ul>"
    '<script>if (a < b) write("<p>no</p>")</script>'
    f'<p>{SECOND} <a href="/x">see&#33;</a><p>End.</p>'
)
EXPECTED_ARTICLE_TEXT = f"Title\n{FIRST}\nFish & chips\none\ntwo\n{SECOND} see!\nEnd."
COMMENTS_HTML = f"<div><span>Ann</span><div><p>{CHATTER}</p></div></div>" * 6
BODY_WITH_AD = BODY.replace("<h2>", f'<div class="ad-slot"><p>{CHATTER}</div><h2>')
LAYOUTS = {
    "semantic": f"<title>x</title><header><h1>Site</h1>{MENU}</header><main><article>{BODY_WITH_AD}"
    f'<footer>Share</footer></article><section id="comments"><article>{CHATTER * 9}</article>'
    f"</section></main><aside><p>{CHATTER}</aside><footer>{CHATTER}</footer>",
    "named": f'<body class="has-sidebar"><div class="cookieBanner"><p>{CHATTER}</p></div>{MENU}'
    f'<div class="wrap with-sidebar"><div class="post-body">{BODY_WITH_AD}</div>'
    f"<div id=sidebar>{CHATTER}</div></div><form><p>{CHATTER}<input></form>",
    "unnamed": f"<div>{MENU}</div><div><p>{CHATTER}</p></div><div><div>{BODY}</div>"
    f"<div>{COMMENTS_HTML}</div></div><div><p>{CHATTER}</p></div>",
    "no container": f"<div class=a><p>{CHATTER}</div>{BODY}<div class=b>{COMMENTS_HTML}</div>{MENU}",
    "unnamed advert": f"<div>{BODY.replace('<h2>', '<div><a href=/>Buy now</a></div><h2>')}</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td><p>{CHATTER}</tr><tr><td>{CHATTER}</table>",
    "inside a form": f"<form><nav>{MENU}</nav><ARTICLE>{BODY}<p hidden>no</p></ARTICLE></form>",
    "beside teasers": f"<div>{BODY}</div><div><article><p>{CHATTER}</p></article></div>",
    "unnamed comments": f"<main><article>{BODY}</article><div>{COMMENTS_HTML * 9}</div></main>",
    "named wrapper": f'<div id="content"><div>{BODY}</div><div>{COMMENTS_HTML}</div></div>',
    "misleading wrapper": f'<div class="navbar"><h1>Site</h1>{MENU}</div><div class="sidebar-left">'
    f'<div>{BODY}</div><div class="sidebar"><p>{CHATTER}</div></div>',
    "misleading names": f'{MENU}<article class="post comments-open">'
    f"{BODY.replace('<h2>', '<h2 id=related-work>')}</article>",
    "cut off": f"<nav>{MENU}<main><!-- <p>no</p> -->{BODY}<div cla",
}


@pytest.fixture(scope="module")
def extractor(spark, sample_dir):
    return fit_extractor(build_weak_labels(read(spark, sample_dir, "pages")))


@given(st.lists(st.integers(-9, 9), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    total, region = find_max_subarray(scores)
    sums = (
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert total == sum(scores[region]) == max(sums)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(extractor, layout):
    assert extractor.main_text(LAYOUTS[layout]) == EXPECTED_ARTICLE_TEXT
    assert Extractor.from_counts({}).main_text(LAYOUTS[layout]) == EXPECTED_ARTICLE_TEXT


@given(
    st.lists(
        st.sampled_from([*"<>/&; x", *"<p> </p> <a <br> <main> <nav> <h1> &#".split()])
    )
)
def test_handles_malformed_html(fragments):
    assert isinstance(Extractor.from_counts({}).main_text("".join(fragments)), str)


def test_weights_are_learned_from_labels(spark):
    page = f"<article><p>{FIRST}</p><ul><li>a tag<li>another tag</ul></article>"
    labelled_df = spark.createDataFrame(
        [(page, FIRST)] * 500, "html string, article string"
    )
    model = fit_extractor(labelled_df)
    assert Extractor.from_counts({}).main_text(page) == f"{FIRST}\na tag\nanother tag"
    assert model.main_text(page) == FIRST
    assert all(
        (weight > 0) == (form == "word")
        for (form, _, _), weight in model.weights.items()
    )


def test_job_extracts_only_article_text_from_every_stored_page(spark, sample_dir):
    expected = []
    for page_id, url, page in read_stored_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(page_main_texts(spark, sample_dir).collect()) == sorted(expected)


def test_handles_edge_case_pages(spark):
    long_text = "\n".join([FIRST] * 3000)
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><article></article><footer>{CHATTER}</footer>", ""),
        ("no markup", "no markup"),
        ("no markup", "no markup"),
        ("one<br>line<br> <br>two", "one line\ntwo"),
        ("<div>" * 5000 + "<p>" + long_text.replace("\n", "<p>"), long_text),
    ]
    pages_df = with_colliding_columns(
        spark.createDataFrame(cases, "html string, text string")
    )
    extracted_df = fit_extractor(build_weak_labels(pages_df)).extract(pages_df)
    assert [row[:2] for row in extracted_df.collect()] == cases
    assert preserves_colliding_columns(extracted_df)
    assert (
        fit_extractor(build_weak_labels(pages_df.limit(0)))
        .extract(pages_df.limit(0))
        .collect()
        == []
    )
