"""Tests for main text extraction from synthetic pages in several markup styles."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamtables.llm import queries, tables
from streamtables.llm.main_text import extract_main_text, extract_page_text
from tests.llm.corpora import generate_prose
from tests.support import make_dataframe, collect_sorted_rows


def make_prose_line(seed, num_words):
    return " ".join(generate_prose(seed, num_words).split())


TEXT_BLOCKS = [
    "Headline",
    make_prose_line(1, 60),
    "Short.",
    "A heading",
    "one",
    "two",
    make_prose_line(2, 25),
    make_prose_line(3, 80),
]
BODY_TEMPLATE = "<p>{1}<p>{2}<h2>{3}</h2><ul><li>{4}<li>{5}</ul><blockquote>{6}</blockquote><p>{7}</p>"
PAGE_PARTS = {
    "title": "<h1>Headline</h1>",
    "body": BODY_TEMPLATE.format(*TEXT_BLOCKS),
    "links": "<ul>"
    + "".join(f'<li><a href="/{n}">{make_prose_line(n, 6)}</a>' for n in range(12))
    + "</ul>",
    "blurb": make_prose_line(20, 40),
    "comments": "".join(
        f"<div><b>Reader {n}</b><p>{make_prose_line(n, 70)}</p></div>"
        for n in range(30, 38)
    ),
}
LAYOUTS = {
    "semantic": "<header><h1>Site</h1>{blurb}</header><nav>{links}</nav><main><article><header>"
    "{title}</header>{body}<aside>{blurb}</aside></article><section id=comments>{comments}"
    "</section></main><form><p>{blurb}</form><footer>{blurb}</footer>",
    "named": '<div class="page has-sidebar"><div class=cookieNotice>{blurb}</div><div class=post>'
    "<div class=post-header>{title}</div><div class=text>{body}<div class=ad-slot><p>{blurb}</div>"
    "</div></div><div class=sidebar><p>{blurb}</div></div>",
    "unnamed": "<div>{links}</div><div><div>{title}{body}{links}</div><div><p>{blurb}</div></div>"
    "<div><h3>8 opinions</h3>{comments}</div><div>{blurb}</div>",
    "random_names": "<div class=x1a>{blurb}</div><div class=q7ad2>{title}<div class=k9z>{body}"
    "<div class=m3m>{blurb}</div></div></div><div class=z2z>{comments}</div>",
    "table": "<form><table><tr><td>{links}<td>{title}{body}<td><p>{blurb}</table></form>",
    "sections": "<article>{title}<section>{body}</section></article><div>{comments}</div>",
    "one_wrapper": "<div>{title}<div>{body}</div><div>{comments}</div><div><p>{blurb}</div></div>",
    "modifiers": '<div id=content><header>{title}</header><div class="text has-ads">{body}</div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(LAYOUTS[layout].format(**PAGE_PARTS)).split("\n")
        == TEXT_BLOCKS
    )


def test_falls_back_to_text_ratios_without_markup_hints():
    page = (
        "<div>{links}</div><div><p>{blurb}</div><div>{body}</div><div>{comments}</div>"
    )
    assert extract_page_text(page.format(**PAGE_PARTS)).split("\n") == TEXT_BLOCKS[1:]


def test_prefers_short_article_over_longer_comments_and_sidebar():
    page = (
        "<div><div>{title}<p>{0}</div><div><p>{blurb}</div><div>{comments}</div></div>"
    )
    assert (
        extract_page_text(page.format(make_prose_line(5, 15), **PAGE_PARTS))
        == f"Headline\n{make_prose_line(5, 15)}"
    )


@pytest.mark.parametrize(
    "wrapper", ["<div>{}</div>", "<div class=row><p>{}</p></div>", "{}<br>"]
)
def test_extracts_individually_wrapped_paragraphs(wrapper):
    article = "".join(map(wrapper.format, TEXT_BLOCKS[1:]))
    page = f"<div><p>{PAGE_PARTS['blurb']}</div><div><h1>Headline</h1>{article}</div>"
    assert extract_page_text(page).split("\n") == TEXT_BLOCKS


@pytest.mark.parametrize(
    "insert",
    [
        "<ins class=adsbygoogle>{blurb}</ins>",
        "<span class=inline-advert>{blurb}</span>",
        "</p><a class=sponsored href=x><p>{blurb}</p></a>",
        "</p><cookie-banner><p>{blurb}</p></cookie-banner>",
        "<div aria-label=Advertisement><p>{blurb}</p></div>",
        "<div itemprop=comment><p>{blurb}</p></div>",
        "<section id=reader-comments><h2>Reader comments</h2><p>{blurb}</p></section>",
        "<section id=related-posts><h2>Related posts</h2><p>{blurb}</p></section>",
    ],
)
def test_removes_boilerplate_inside_article(insert):
    page = "<article>{title}<p>{0}" + insert + "<p>{1}</article>"
    extracted = extract_page_text(
        page.format(TEXT_BLOCKS[1], TEXT_BLOCKS[7], **PAGE_PARTS)
    )
    assert extracted.split("\n") == ["Headline", TEXT_BLOCKS[1], TEXT_BLOCKS[7]]


@pytest.mark.parametrize(
    "part",
    [
        "<h2 id=side-effects>Side effects</h2><p>{blurb}</p>",
        "<section id=side-effects><h2>Side effects</h2><p>{blurb}</p></section>",
        '<section aria-label="All about side effects"><h2>Side effects</h2><p>{blurb}</section>',
        "<h2>Side effects</h2><pre><span class=comment>{blurb}</span></pre>",
    ],
)
def test_keeps_content_with_boilerplate_like_attributes(part):
    page = ("<article>{title}{body}" + part + "</article>").format(**PAGE_PARTS)
    assert extract_page_text(page).split("\n") == [
        *TEXT_BLOCKS,
        "Side effects",
        PAGE_PARTS["blurb"],
    ]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a &amp;lt; b&#33; &#x41;\n\t<b>c</b>d<br>e", "a &lt; b! A cd\ne"),
        ('<p title="a>b">x<script>"</p><p>y"</script><!-- <p>z -->w</P>', "xw"),
        ("<p>1 < 2 <span hidden>no</span>and <a href=x>so</a> on", "1 < 2 and so on"),
        ("<title>t</title><style>p{}</style>plain", "plain"),
        ("<p>seen<!-- never closed <p>unseen", "seen"),
        ("<nav>only a menu</nav><ul><li><a href=x>and a link</a></ul>", ""),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 30_000 + "deep" + "</b>" * 30_000, "deep"),
    ],
    ids=range(8),
)
def test_parses_markup_leniently(source, text):
    assert extract_page_text(source) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            ["<", ">", "</", "/", "=", '"', " ", "&", "<!--", "a", "p", "td", "text."]
        )
        | st.sampled_from(
            "p h1 li td tr div main article header form a b".split()
        ).flatmap(lambda tag: st.sampled_from([f"<{tag}>", f"</{tag}>"]))
    )
)
def test_arbitrary_markup_yields_nonempty_normalized_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert all(
        block and block == " ".join(block.split()) for block in text.splitlines()
    )


def test_extracts_text_for_every_edge_case_row(spark):
    long_page = "<article>" + f"<p>{TEXT_BLOCKS[1]}" * 8000
    rows = [
        (1, None, "old"),
        (None, "", None),
        *[(2, "<p>Hello.", "old")] * 2,
        (3, long_page, ""),
    ]
    pages_df = make_dataframe(spark, rows, "page_id bigint, html string, text string")
    expected = [
        (None, ""),
        (1, ""),
        *[(2, "Hello.")] * 2,
        (3, "\n".join([TEXT_BLOCKS[1]] * 8000)),
    ]
    assert collect_sorted_rows(extract_main_text(pages_df)) == expected
    assert collect_sorted_rows(extract_main_text(pages_df.limit(0))) == []


def test_sample_page_text_matches_article_element(spark, medium_dir):
    def get_article_text(source):
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = collect_sorted_rows(tables.read_pages(spark, medium_dir))
    expected = Counter(
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in pages
    )
    assert (
        Counter(collect_sorted_rows(queries.html_extraction(spark, medium_dir)))
        == expected
    )
