"""Test that articles embedded in page templates are extracted exactly. Inline test pages are synthetic."""

import re
from collections import Counter
from html import escape, unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from obsgrid.llm import queries
from obsgrid.llm.html_extraction import (
    find_best_path,
    extract_main_text,
    find_consensus_paths,
    extract_page_text,
)
from tests import brute_force as brute
from tests.compare import assert_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    check_and_collect_rows,
    add_colliding_columns,
)

MENU = "".join(f'<li><a href="/{n}">section {n}</a>' for n in range(5))
TEMPLATES = {
    "semantic": """<header><h1>The site</h1></header><nav><ul>{menu}</ul></nav><main><article>
        <header><h1>{title}</h1></header>{body}<aside>{noise}</aside><footer>{noise}</footer></article>
        <section id="comments"><article><p>{noise} {noise}</p></article></section></main>""",
    "classes": """<div id="cookieNotice">{noise}</div><div class="page has-sidebar">
        <div class="post post-{n}"><h1>{title}</h1><div class='entry'>{body}<div class=ad-slot>{noise}</div>
        <form><p>{noise}</p></form></div></div><div class="right-sidebar"><p>{noise}</p></div></div>""",
    "tables": """<FORM><TABLE><TR><TD><UL>{menu}</UL><TD class="c{n}"><H1>{title}</H1>{body}
        <TR><TD class=footer>{noise}</TABLE></FORM>""",
    "opaque": """<div><h1>The site</h1></div><div class="w"><div class="h"><h1 id="social">{title}</h1></div>
        <div class="b">{body}<div aria-hidden="true">{noise}</div></div></div><div>{noise}</div>""",
    "misnamed": """<div class="content-sidebar-wrap"><article class="post comments-open"><h2>{title}</h2>
        {body}<ins class="adsbygoogle">{noise}</ins></article><ol class="commentlist"><li>{noise}</ol>""",
    "unclosed": """<div class="menu"><ul>{menu}</ul><div id="story"><h1>{title}</h1>{body}<script>a = "<p>""",
}


def make_pages_df(spark, rows):
    return documents(spark, rows, "url").withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_article_from_template(chance, template):
    blocks = [
        generate_text(chance, 5),
        *(f"{generate_text(chance, 30, lang)} <&> \"'" for lang in ("en", "de", "ru")),
    ]
    body = "".join(
        f"\n<p>  {escape(block).replace(' ', ' \t\n', 3)}" for block in blocks[1:]
    )
    template_args = {
        "menu": MENU,
        "title": blocks[0],
        "body": body,
        "noise": generate_text(chance, 60),
    }
    assert extract_page_text(TEMPLATES[template].format(n=7, **template_args))[
        0
    ] == "\n".join(blocks)
    assert (
        len(
            {
                find_best_path(TEMPLATES[template].format(n=n, **template_args))
                for n in (7, 1_234)
            }
        )
        == 1
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("bare 1 < 2 <3 text", "bare 1 < 2 <3 text"),
        (
            "<p>in<b>li</b>ne <a href='>'>link</a><br>next&nbsp; line",
            "inline link\nnext line",
        ),
        (
            "<p>&amp;lt; &eacute;&#x1F326;&#65 &am &#" + "9" * 5_000 + ";",
            "&lt; é🌦A &am �",
        ),
        (
            "<p>a<!-- <p>b --> c<svg/>d<svg><text>e</text></svg><i hidden>f</i></p></p></div>g",
            "a cd\ng",
        ),
        (
            "<p>a<button><div>b</button> c<p style='DISPLAY: none'>d<p>e<a href=\"x",
            "a\nc\ne",
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        (
            "<div class=part>a first half</div><div>ad</div><div class=part>end</div>",
            "a first half\nend",
        ),
        (f"<title>t</title><nav>n</nav><ul>{MENU}</ul><footer>f</footer>", ""),
        (
            "\ufeff<p>a<noembed>b</noembed><noframes>c</noframes><datalist><option>d</datalist>",
            "a",
        ),
        (
            "<p>a<script>b = '</scripts>' + c</SCRIPT\n>d<!-- e --!>f<script src=g/>h</script>",
            "adf",
        ),
        ("<p>a<svg><title/><style /></svg>b<script src='c'/>d", "abd"),
    ],
    ids=range(11),
)
def test_parses_markup_like_a_browser(html, text):
    assert extract_page_text(html)[0] == text


@pytest.mark.parametrize(
    "before", ["<a name=top>", "<a href=/>Logo", "<a href=1>One<a href=2>Two</a>"]
)
def test_unclosed_anchor_does_not_mark_article_as_link_text(chance, before):
    text = generate_text(chance, 40)
    assert (
        extract_page_text(f"{before}<div><p>{text} <a href=3>Source</a></div>")[0]
        == f"{text} Source"
    )


def test_links_wrapping_block_elements_are_treated_as_navigation(chance):
    cards = "".join(
        f"<a href={n}><div><h3>Teaser</h3><p>{generate_text(chance, 40)}</div></a>"
        for n in range(3)
    )
    assert extract_page_text(f"<div><p>Brief.<div>{cards}</div></div>")[0] == "Brief."


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <td> </ul> <article> <br> x y".split()
        )
    )
)
def test_malformed_nesting_preserves_text_and_order(tokens):
    text, _, _ = extract_page_text("".join(tokens), ["body"])
    assert text.replace("\n", "") == "".join(
        token for token in tokens if len(token) == 1
    )


def test_host_consensus_overrides_best_path_for_short_articles(spark, chance):
    boilerplate = generate_text(chance, 25)
    articles = [generate_text(chance, 200) for _ in range(8)] + ["Brief.", ""]
    html_pages = [
        f'<div class="left"><p>{boilerplate}</div><div class="mid"><p>{text}</div>'
        for text in articles
    ]
    rows = [
        (page_id, html, f"https://Host.example:443/{page_id}")
        for page_id, html in enumerate(html_pages)
    ]
    rows += [
        (10, "<section>Another template", "http://host.example"),
        (11, html_pages[8], "http://b.example"),
    ]
    pages_df = make_pages_df(spark, rows)
    assert Counter(map(find_best_path, html_pages)) == {
        "body>div.mid": 8,
        "body>div.left": 2,
    }
    assert find_consensus_paths(pages_df).collect() == [
        ("host.example", ["body>div.mid"])
    ]
    assert find_consensus_paths(pages_df, min_share=0.1).first().paths == [
        "body>div.mid",
        "body>div.left",
    ]
    expected = [(page_id, text, True) for page_id, text in enumerate(articles)]
    expected += [(10, "Another template", False), (11, boilerplate, False)]
    assert_rows(
        extract_main_text(pages_df).select("page_id", "text", "by_consensus"), expected
    )


def test_handles_edge_case_pages(spark, chance):
    long_text = "\n".join([generate_text(chance, 50, "ru")] * 8_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<", "<"),
        ("<div>tie</div><table><td>too</table>", "tie\ntoo"),
    ]
    cases += [
        ("<div>" * 50_000 + "deep", "deep"),
        ("<p>" + long_text.replace("\n", "<p>"), long_text),
    ]
    rows = [
        (None, html, url)
        for html, _ in cases
        for url in (None, "no host", "http://a", "http://a")
    ]
    pages_df = add_colliding_columns(
        make_pages_df(spark, rows), "TEXT", "host", "paths"
    )
    actual = check_and_collect_rows(
        extract_main_text(pages_df).drop("html"), "text", "n_chars", "host"
    )
    assert actual == sort_rows((text, len(text), "host") for _, text in cases * 4)
    assert extract_main_text(pages_df.limit(0)).collect() == []
    invalid_utf8_df = pages_df.limit(1).withColumn(
        "html", lit(b"<p>a\xff").cast("string")
    )
    assert extract_main_text(invalid_utf8_df).first().text == "a�"


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    expected = []
    for page in brute.load(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(
        queries.html_extraction(spark, sample_dir).drop("path", "by_consensus"),
        expected,
    )
