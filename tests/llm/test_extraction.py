"""Test that extraction recovers the exact article text from synthetic HTML pages."""

from html import escape
from random import Random

import pyarrow as pa
import pytest

from dbvitals.llm.extraction import (
    TemplateEntry,
    extract_main_text,
    extract_page_text,
    find_nested_classes,
)
from dbvitals.llm.markup import PageParser
from tests.llm.corpora import LONG_TEXT, prose, create_df_with_conflicting_columns
from tests.rows import values

RNG = Random(1)


def words(count):
    return " ".join(prose(RNG, count))


def to_html_paragraphs(lines):
    return "".join(f"<p>{escape(line)}</p>" for line in lines)


def semantic_page(title, lines):
    comments = "".join(
        f"<article><p>{words(90)}</article>" for _ in range(RNG.randrange(4))
    )
    return f"""<!DOCTYPE html><head><title>{title}</title><script>x = "</p><p>no"</script></head>
        <body><header><h1>The site</h1></header><nav><a href="/">{words(2)}</a></nav>
        <div class="has-sidebar"><article><header><h1>{title}</h1><p>by someone</p></header>
        {to_html_paragraphs(lines[:1])}<div class="ad-slot">{words(9)}</div>{to_html_paragraphs(lines[1:])}
        <form><p>{words(5)}<button>Send</button></form></article><aside>{words(300)}</aside></div>
        <section id="comments">{comments}</section><footer>&copy; {words(8)}</footer>"""


BOILERPLATE_HTML = to_html_paragraphs(words(80) for _ in range(4))


def obscure_page(title, lines):
    """Render a page with no semantic markup, where boilerplate is the longest text block."""
    replies = "".join(
        f'<div class="k"><p>{words(30)}</div>' for _ in range(RNG.randrange(9))
    )
    return f"""<body class="p{RNG.random()}"><div class="q">{BOILERPLATE_HTML}</div>
        <div class="w"><h1>{title}</h1><div class="e">{to_html_paragraphs(lines)}<p>Thanks for reading.</p>
        <ul><li><a href="/a">{words(4)}</a><li><a href="/b">{words(4)}</a></ul></div></div>
        <div class="r">{words(20)}</div><div class="t">{replies}</div></body>"""


def run_extraction(spark, rows):
    urls, pages = (pa.array([row[i] for row in rows], pa.string()) for i in (0, 1))
    ids = pa.array(range(len(rows)), pa.int64())
    df = create_df_with_conflicting_columns(spark, page_id=ids, url=urls, html=pages)
    return values(
        extract_main_text(df.withColumnRenamed("hits", "text")), "text", by="page_id"
    )


def extract_single_page(page):
    return extract_page_text(PageParser().read(page), {})


def test_extracts_articles_using_per_host_templates(cluster):
    rows, expected = [], []
    hosts = [
        ("big", obscure_page, 60),
        ("tidy", semantic_page, 30),
        ("two", semantic_page, 2),
    ]
    for host, render_page, num_pages in hosts:
        for i in range(num_pages):
            lines = [f"{words(40)} <&>" for _ in range(4)] if i % 9 else [words(2)]
            lines += ["A line that many articles share."] * (i % 3 < 2)
            expected.append("\n".join([words(5), *lines]))
            page = render_page(expected[-1].split("\n")[0], lines)
            rows.append((f"https://{host}.example.com/{i}", page))
    assert run_extraction(cluster, rows) == expected
    assert extract_single_page(rows[1][1]) != expected[1]


def test_classes_must_be_ordered_and_nested():
    page_entries = dict.fromkeys((2, 4, 3), TemplateEntry(1, 9, 0))
    nested, overlapping, unordered, singleton = (
        TemplateEntry(class_id, 5, 0) for class_id in (2, 3, 4, 5)
    )
    candidates = page_entries | {
        10: nested,
        11: nested,
        20: overlapping,
        21: overlapping,
        30: unordered,
        31: unordered,
    }
    tokens = [2, 10, 11, 10, 99, 11, 20, 4, 21, 30, 31, 31, 30, 40, 3]
    assert [
        result[0]
        for result in find_nested_classes(tokens, candidates | {40: singleton})
    ] == [1, 2]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<P>a <b>b</b>c\n\t d<br>e<p>f &amp;lt; &#x263A;&nbsp;g</div>",
            "a bc d e\nf &lt; ☺ g",
        ),
        (
            '<p title="a > b">1 < 2<!-- <p>no --></p><style>p {}</style><p hidden>no',
            "1 < 2",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table>f",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<form><div><p>all of the page is in a form</div></form>",
            "all of the page is in a form",
        ),
        ("<nav>menu</nav><article></article><div class=ad>advert</div>", ""),
        (
            '<ul title="a hidden cost"><li>* * *</ul><p style="display: none">no',
            "* * *",
        ),
        ("plain text <script>never closed", "plain text"),
        ("<div>" * 5000 + "deep" + '<a href="' * 5000, "deep"),
    ],
    ids=range(8),
)
def test_handles_malformed_and_unusual_markup(page, text):
    assert extract_single_page(page) == text


def test_handles_edge_case_rows_and_empty_input(spark):
    duplicates = [
        ("//copies.test", f"<div class=ad>{n}</div><article><p>the same")
        for n in range(9)
    ]
    rows = [
        ("//a.test", None),
        ("//a.test", ""),
        (None, "<p>no host"),
        ("no url", "<p>no host"),
    ]
    rows += [("//a.test", f"<p>{LONG_TEXT}")] * 2
    expected = ["", "", "no host", "no host", LONG_TEXT, LONG_TEXT]
    assert run_extraction(spark, rows + duplicates) == expected + ["the same"] * 9
    assert run_extraction(spark, []) == []
