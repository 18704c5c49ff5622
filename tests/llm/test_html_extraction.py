"""Test wrapper induction and article extraction on synthetic HTML pages."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from starforge.llm.html_extraction import extract_main_text, infer_wrappers
from starforge.llm.html_pages import parse_page
from starforge.llm.main_text import Extractor
from starforge.llm.wrappers import Term, serialize_wrapper, load
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import assert_rows, frame

PAGES_SCHEMA = "page_id long, url string, html string"
BOILERPLATE_TEXT = "Sign up today and never miss another one of our stories"

# Synthetic sites. In the last three, only comparing pages separates content from boilerplate.
LAYOUTS = {
    "semantic.example": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article>{article}
        <div class="ad-slot">{noise}</div></article><section id="comments"><article><p>{noise}
        </article></section></main><aside>{noise}</aside><footer>{fixed}</footer>""",
    "named.example": """<form><div class="wrap has-sidebar"><div id="topMenu">{menu}</div>
        <div class="post-{number} entry">{article}</div><div class="sidebar">{noise}</div>
        <div class="cookie-bar">{fixed}</div></div></form>""",
    "plain.example": """<div>{menu}</div><div><div>{article}<center>{fixed}</center></div>
        <div>{noise}</div></div><div>{fixed}</div>""",
    "tables.example": """<table><tr><td>{menu}<td>{article}<td>{noise}<tr><td>{fixed}</table>""",
    "chatty.example": "<p>{noise}<div class=a>{article}</div><div class=b>"
    + "<p>{noise}" * 20,
}


def make_site_page(layout, page_id):
    rng = random.Random(page_id)
    blocks = [
        generate_text(100 * page_id + n, rng.randint(3, 70))
        for n in range(rng.randint(2, 9))
    ]
    tags = [
        "<p>{}",
        "<p>{}</p>",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote>{}</blockquote>",
    ]
    templates = ["<h1>{}</h1>", "<p>{}</p>", *rng.choices(tags, k=len(blocks))]
    links = [
        f"<li><a href=/{n}>{generate_text(n, 2)}</a>" for n in range(page_id % 4 + 2)
    ]
    source = layout.format(
        article="".join(
            template.format(block) for template, block in zip(templates, blocks)
        ),
        menu=f"<ul>{''.join(links)}</ul>",
        noise=generate_text(-page_id - 10**6, 12),
        fixed=BOILERPLATE_TEXT,
        number=page_id,
    )
    return source, "\n".join(blocks)


def build_wrapper(*sources):
    wrapper, *others = (Term.of(parse_page(source)) for source in sources)
    for other in others:
        wrapper.absorb(other)
    return wrapper


@pytest.mark.parametrize(
    ("sources", "expression"),
    [
        (["<h1>a</h1><p>x", "<h1>a</h1><p>y"], "h1[#fixed] p[#slot]"),
        (["<h1>a</h1><p>x", "<p>y"], "h1[#fixed]? p[#slot]"),
        (["<p>x<p>y", "<p>x<p>z"], "p[#fixed] p[#slot]"),
        (["<p>x<p>y", "<p>x<p>y<p>z"], "(p[#slot])+"),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"], "(dt[#slot]? dd[#slot]?)+"),
        (
            ["<ul><li>a</ul>", "<ul><li>b<li>c</ul><ul><li>d</ul>"],
            "(ul[(li[#slot])+])+",
        ),
    ],
)
def test_mismatches_generalize_to_slots_optionals_and_repeats(sources, expression):
    assert (
        str(build_wrapper(*sources))
        == str(build_wrapper(*sources[::-1]))
        == f"html[{expression}]"
    )
    assert (
        str(load(serialize_wrapper(build_wrapper(*sources), 100)))
        == f"html[{expression}]"
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ["<p>", "<div>", "</div>", "<li>", "<h2>", "</h2>", "x", "<br>"]
            )
        ),
        min_size=1,
        max_size=5,
    )
)
def test_wrapper_covers_all_page_text(token_lists):
    def count_chars(term):
        return term.chars + sum(map(count_chars, term.children()))

    sources = ["".join(tokens) for tokens in token_lists]
    wrapper = build_wrapper(*sources)
    assert (wrapper.seen, count_chars(wrapper)) == (
        len(sources),
        "".join(sources).count("x"),
    )
    assert all(
        set(Extractor(wrapper).extract(parse_page(s))) <= {"x", "\n"} for s in sources
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p> a <b>b</b>c\n\t d &amp;lt; &#x1F600; 1 < 2<br>e",
            "a bc d &lt; 😀 1 < 2\ne",
        ),
        (
            '<title>t</title><script>"</p>"</script><P title="a>b">x<!-- <p>y --></P><p',
            "x",
        ),
        ("<p>a<span hidden>b</span><svg/>c</div></li><style>p{}", "ac"),
        ("<article><header><h1>Title</h1><p>by someone</header><p>text", "Title\ntext"),
        ("<section><h1>ab</h1><p>cd</section><section><p>efg</section>", "ab\ncd\nefg"),
        (f"a&#{'9' * 5000};", "a\ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>a</p><h2>b</h2>" * 4000, "\n".join("ab" * 4000)),
    ],
    ids=[
        "inline",
        "scripts",
        "hidden",
        "own header",
        "sections",
        "reference",
        "deep",
        "wide",
    ],
)
def test_extracts_text_from_single_malformed_page(source, text):
    assert Extractor(build_wrapper(source)).extract(parse_page(source)) == text


def test_extracts_articles_from_every_layout(spark):
    hosts = [host for host in LAYOUTS for _ in range(40)]
    cases = [
        (n, f"http://{h}/{n}", *make_site_page(LAYOUTS[h], n))
        for n, h in enumerate(hosts)
    ]
    cases += [
        (n, "http://copies.example/", f"<p>same</p><nav>{n}</nav>", "same")
        for n in range(9)
    ]
    cases += [cases[0], (None, None, "<p>a", "a")]
    cases += [(1, "http://plain.example/", None, ""), (2, "", "", "")]
    pages = with_clashing_columns(
        frame(spark, PAGES_SCHEMA, [page[:3] for page in cases])
    )
    texts = extract_main_text(pages, infer_wrappers(pages, lane_size=4))
    assert_rows(texts, [(page_id, url, text) for page_id, url, _, text in cases])


def test_empty_input(spark):
    assert extract_main_text(frame(spark, PAGES_SCHEMA, [])).isEmpty()
