"""Tests for main text extraction, with boilerplate detected by markup or by block frequency."""

from collections import Counter
from html.parser import HTMLParser

import pytest

from kinpath.llm.html_tree import Page
from kinpath.llm.site_templates import extract_main_text
from kinpath.llm.sources import PAGES
from tests.llm.support import make_text, with_conflicting_columns
from tests.support import collect_as_dict, make_table

BODY = make_text(0, 3)

# Synthetic HTML pages mapped to their expected main text.
LAYOUT_CASES = {
    None: "",
    "": "",
    "plain  text": "plain text",
    "<p>a &amp;\n b&nbsp;&#233;&lt;p&gt;<p><b>c</b>d<br>1 < 2": "a & b é<p>\ncd\n1 < 2",
    '<title>t</title><script>x="</p>"</script><!-- <p>no --><P title="a>b">ok</P><style>p{}': "ok",
    "<header><h1>Site</h1></header><nav>Home</nav><footer>Legal</footer>": "",
    "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table></div>": "one\ntwo\na\nb\nc",
    f"<div id=cookieNotice>OK?</div><main><p>{BODY}</p><form><p>Mail</p></form></main>": BODY,
    f"<p hidden>no<p>{BODY}<span class='ad'>Buy</span><button>Like</button>": BODY,
    f"<div><a href=/>Home</a> <a href=/b/>Blog</a></div><p><a>See</a> {BODY}": f"See {BODY}",
    f"<form><div class=has-sidebar><h1>T</h1><p>{BODY}</div><div>Buy</div></form>": f"T\n{BODY}",
    f"<div><h2>T</h2><p>{BODY}</div><div>{'<div>Nice post, thanks!</div>' * 20}": f"T\n{BODY}",
    f"<main><div><div><h1>T</h1></div><div><p>{BODY}</div></div><div>Buy</div>": f"T\n{BODY}",
    f"<div><h1>T</h1><p>{BODY}</div>"
    + f"<div><p>{BODY}</div>" * 2: "T"
    + f"\n{BODY}" * 3,
    f"<h2 id=comments>T</h2><p><a>Link</a><p><a>One</a> <a>Two</a><p>{BODY}": f"T\nLink\n{BODY}",
    f"<nav>Home<article><h1>T</h1><p>{BODY}</article>": f"T\n{BODY}",
    f"<article><header><h1>T</h1>By me</header><p>{BODY}<aside>Also</aside><p><a>Source</a>"
    "<article>First!</article></article><div>Buy</div>": f"T\n{BODY}\nSource",
    f"<article>Short</article><div class=user-comments><article>{BODY}</article></div>": "Short",
    f"<main><section><h1>T</h1><p>{BODY}</section><section><p>End.</section>": f"T\n{BODY}\nEnd.",
    f"<main><header><h1>T</h1></header><p>{BODY}<div class=share-buttons>Mail": f"T\n{BODY}",
    f"<div><h1>T</h1><p>Lead.</div><div>{BODY}</div>": f"T\nLead.\n{BODY}",
    f"<article><h1>T</h1><p>{BODY}</article><article><h2>U</h2><p>Brief.": f"T\n{BODY}\nU\nBrief.",
    f"<article><h1>T</h1><section id=binary-search><p>{BODY}</section>": f"T\n{BODY}",
    "<article><section id=side-effects>a</section><section id=discussion>b</section>"
    "<div id=related-work>c</div><div id=cookie-dough>d</div><div id=comments>e": "a\nb\nc\nd",
    "<article><h2 class=section-header>T</h2><table><tr class=header><th>a<tr><td>b": "T\na\nb",
    f"<article><header><h1>T</h1><p class=byline>Me<p>Lead.</header><p>{BODY}": f"T\nLead.\n{BODY}",
    f"<article><h1>T</h1><p>Own.<div class=comments><h1>Comments</h1><p>{BODY}</div>": "T\nOwn.",
}


def extract_text_blocks(html: str) -> list[str]:
    """Extract the text between block-level tags using the standard library's HTML parser."""
    parser, blocks = HTMLParser(), [""]

    def on_tag(tag: str, attributes: list = ()) -> None:
        if tag not in ("a", "b", "em", "i", "span", "strong"):
            blocks.append("")

    def on_text(text: str) -> None:
        blocks[-1] += text

    parser.handle_starttag, parser.handle_endtag, parser.handle_data = (
        on_tag,
        on_tag,
        on_text,
    )
    parser.feed(html)
    parser.close()
    return [" ".join(block.split()) for block in blocks if block.strip()]


def test_template_detection_matches_per_host_block_counts(spark):
    rows = []
    for n in range(60):
        host = n % 3
        header_blocks = [
            f"Motto {host}",
            "Shared by all hosts",
            f"Offer {n // 3 % 2}",
            f"Teaser {n // 9}",
        ]
        divs = "".join(f"<div>{text}</div>" for text in header_blocks)
        rows.append(
            (
                n,
                f"http://host{host}/",
                f"<div>{divs}</div><div><p>{make_text(n)}</p></div>",
            )
        )
    block_counts = Counter(
        (url, block) for _, url, html in rows for block in extract_text_blocks(html)
    )
    expected = {
        n: [b for b in extract_text_blocks(html) if block_counts[url, b] < 0.3 * 20]
        for n, url, html in rows
    }
    actual = extract_main_text(make_table(spark, rows, PAGES.schema)).collect()
    assert {row.page_id: row.text.split("\n") for row in actual} == expected
    assert {row.n_template_blocks for row in actual} == {3}


def test_extracts_main_text_without_site_template(spark):
    rows = [(n, None, html) for n, html in enumerate(LAYOUT_CASES)]
    result_df = extract_main_text(
        with_conflicting_columns(make_table(spark, rows, PAGES.schema))
    )
    expected = [(text, len(text)) for text in LAYOUT_CASES.values()]
    assert [(row.text, row.n_chars) for row in sorted(result_df.collect())] == expected


def test_boilerplate_removal_is_scoped_to_host(spark, either_size):
    def wrap_in_template(text: str) -> str:
        return (
            f"<div><p>Our motto<p>Since 1901</div><div><p>{text}<p>Read us daily.</div>"
        )

    cases = [
        ("shop.example", wrap_in_template(make_text(n)), make_text(n)) for n in range(6)
    ]
    cases += [
        (
            "other.example",
            wrap_in_template("Own."),
            "Our motto\nSince 1901\nOwn.\nRead us daily.",
        )
    ]
    # Duplicate pages count once, and a paragraph an author repeats on some pages is not boilerplate.
    cases += [("copies.example", f"<div>{BODY}</div>", BODY)] * 8
    for n in range(10):
        lines = [make_text(n), *["As I said."] * (n % 2)]
        cases += [
            (
                "blog.example",
                f"<article><p>{'<p>'.join(lines)}</article>",
                "\n".join(lines),
            )
        ]
        cases += [
            ("mirror.example", f"<article><p>{BODY}<p>v{n}</article>", f"{BODY}\nv{n}")
        ]
    rows = [(n, f"https://{host}/{n}", html) for n, (host, html, _) in enumerate(cases)]
    result_df = extract_main_text(make_table(spark, rows, PAGES.schema))
    assert collect_as_dict(result_df, "page_id", "text") == {
        n: case[2] for n, case in enumerate(cases)
    }


def test_extracts_article_text_from_sample_pages(spark, larger_tables):
    pages_df = PAGES.load(spark, larger_tables)
    articles_df = pages_df.selectExpr(
        "page_id", "regexp_extract(html, '(?s)<article>(.*)</article>')"
    )
    expected = {
        n: "\n".join(extract_text_blocks(html)) for n, html in articles_df.collect()
    }
    assert collect_as_dict(extract_main_text(pages_df), "page_id", "text") == expected


@pytest.mark.parametrize(
    "junk", ["<div>", "<b>", "</p>", "<a href='", "<!--", "<script>", "&#9"]
)
def test_parses_deeply_nested_and_malformed_html_in_one_pass(junk):
    assert Page("<p>text</p>" + junk * 50_000 + "9" * 5000).blocks[0].text == "text"
