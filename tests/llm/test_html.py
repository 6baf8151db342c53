"""Tests for main text extraction from pages with known content. All sites and comments are synthetic."""

import random
import time
from collections import defaultdict

import pytest

from stockcurves.llm import documents as shared
from stockcurves.llm import html_templates
from stockcurves.llm.html_blocks import parse_page, hash_token
from stockcurves.llm.html_templates import deduce_templates, extract_main_text
from stockcurves.llm.main_text import Template, main_text
from stockcurves.llm.queries import page_main_text
from tests.llm.corpora import (
    LONG_TEXT,
    sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

BOILERPLATE_NOTICE = (
    "We would like you to know that this long notice stands on every page of the site. "
    * 9
)

LAYOUTS = {
    "semantic": """<header><h1>The Site</h1><nav>{menu}</nav></header><main><article>
        <header><h1>{title}</h1></header>{body}<div class="share-bar">Share {aside}</div></article>
        <section id="comments">{comments}</section></main><aside>{aside}</aside>
        <form><label>Mail</label><input name=a></form><footer>{notice}</footer>""",
    "labelled": """<div id="page" class="has-sidebar"><div class="topMenu">{menu}</div>
        <div class="cookie-banner">{notice}</div><div class="post post-{number}0"><h1>{title}</h1>
        <div class="entry">{body}<div class="ad">{aside}</div></div>
        <div class="comment-list">{comments}</div></div><div class="sidebar">{aside}</div></div>""",
    "obscure": """<div class="x1">{menu}</div><div class="x2"><p>{notice}</p></div>
        <div class="x3"><div class="x4"><h2>{title}</h2>{body}<p class="x5">Read on for free</p>
        <p>Thank you for reading</p></div><div class="x6">{comments}</div></div>
        <div class="x7">{aside}</div>""",
    "table": """<table><tr><td>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}<ul>{menu}</ul>
        <td>{aside}</table><div>All rights reserved</div>""",
}


def generate_line(seed: object, n_words: int) -> str:
    return generate_text(seed, n_words).replace("\n", " ")


def make_site_page(layout: str, page_id: int) -> tuple[str, str]:
    """Return a page's HTML and expected main text. Some articles are shorter than their comments."""
    rng = random.Random(page_id)
    title = generate_line((layout, page_id), 6)
    paragraphs = [
        generate_line((page_id, i), 60) for i in range(rng.choice([0, 2, 4, 7]))
    ] + [f"{page_id}"]
    comments = (
        f'<div class="r"><div class="n">{generate_line((page_id, i, 0), 2)}</div>'
        f"<p>{generate_line((page_id, i, 1), 70)}</p></div>"
        for i in range(rng.randint(0, 6))
    )
    html = LAYOUTS[layout].format(
        number=page_id,
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu="".join(
            f'<li><a href="/{i}">{generate_line((page_id, i, 2), 4)}</a>'
            for i in range(5)
        ),
        comments="".join(comments),
        aside=generate_line((page_id, "aside"), 15),
        notice=BOILERPLATE_NOTICE,
    )
    return html, "\n".join([title, *paragraphs])


def make_pages_df(spark, rows):
    return spark.createDataFrame(list(rows), "page_id long, url string, html string")


def extract_without_template(html: str) -> str:
    return main_text(parse_page(html), Template())


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;&#x20;b&nbsp;&lt;i&gt;\n\tc<b>d</b> e</P><P>f<br>g",
            "a & b <i> cd e\nf\ng",
        ),
        ('<script>x="</p><p>no"</script><!-- <p>no --><style>p{}</style><p>yes', "yes"),
        (
            '<p title="a > b">1 < 2 <span hidden>no</span><button>no</button></div>',
            "1 < 2",
        ),
        (
            "<article><h1>T</h1><ul><li>a<li>b</ul><p>a</p><p>a</p></article>",
            "T\na\nb\na\na",
        ),
        (
            "<form><h1>T</h1><p>The whole page is a form</p></form>",
            "T\nThe whole page is a form",
        ),
        (
            '<p>a <a href="/">link</a> here</p><p><a href="/">all</a></p>',
            "a link here\nall",
        ),
        ("<nav>only a menu</nav><script>never closed", ""),
        pytest.param(
            f"&#xD800; &#{'9' * 5000};", "\ufffd \ufffd", id="no such characters"
        ),
        ("no markup", "no markup"),
    ],
)
def test_parses_markup_into_text_blocks(html, text):
    assert extract_without_template(html) == text


COMMENT = '<div class="r"><div class="n">Name</div><p>A reader goes on and on and on</p></div>'


@pytest.mark.parametrize(
    "html",
    [
        f'<div class="a"><h1>Title</h1><p>Some words of text</p></div><div>{COMMENT * 3}</div>',
        "<div>A notice at the top</div><div><h1>Title</h1><p>Some words of text</div><div>The end",
        '<div class="c9ad41"><h1>Title</h1><p>Some words of text</p></div>',
        '<title>Title | Site</title><div id="post-header"><h1>Title</h1></div>Some words of text',
        '<div id="header"><h1>Site</h1></div><article><header><h2>Title</h2>by N.</header>'
        "Some words of text</article>",
        f'<article class="comments-open"><h1>Title</h1>Some words of text</article>{COMMENT}',
        '<div class="content-sidebar-wrap"><article><h1>Title</h1>Some words of text</article>'
        f"<aside>{BOILERPLATE_NOTICE}</aside></div><footer>{BOILERPLATE_NOTICE}</footer>",
        f'<div class="sidebar"><article><h1>Teaser</h1>{BOILERPLATE_NOTICE}</article></div>'
        f"<div><h1>Title</h1>Some words of text</div><footer>{BOILERPLATE_NOTICE}</footer>",
        "<article><h1>Title</h1><p>Some words of text</p>"
        f"<section><h2>Comments (1)</h2><article><p>{BOILERPLATE_NOTICE}</article></section></article>",
        f"<div><h1>Title</h1><p>Some words of text</div><div><h3>Leave a Reply</h3><p>{BOILERPLATE_NOTICE}",
        '<article><h1>Title</h1>Some words of text<div role="dialog">Accept</div>'
        f'<div class="werbung">Kaufen</div><div id="commentaires">{BOILERPLATE_NOTICE}</div></article>',
    ],
)
def test_falls_back_to_page_structure_without_template(html):
    assert extract_without_template(html) == "Title\nSome words of text"


def test_keeps_article_headings_that_resemble_boilerplate():
    html = """<article><h1>Title</h1><h2 class="section-header">Syntax</h2><p>One</p>
        <h2 class="section-header">Comments</h2><p>Two</p>
        <table><tr class="header"><th>Sign<tr><td>#</table></article>"""
    assert (
        extract_without_template(html) == "Title\nSyntax\nOne\nComments\nTwo\nSign\n#"
    )


SOURCES = '<ul><li><a href="/a">First source</a><li><a href="/b">Second source</a></ul>'

ARTICLE_PARTS = {
    '<p>The <span class="search-term">needle</span> was found.</p>': "The needle was found.",
    '<div>Press <span class="menu">File</span> first.</div>': "Press File first.",
    '<section id="binary-search"><h2>Halving</h2><p>It is fast.</section>': "Halving\nIt is fast.",
    '<section id="navigation"><h2>Navigation</h2><p>By stars.</section>': "Navigation\nBy stars.",
    '<h2 id="social-security">Pensions</h2><h3><span id="ads">Ads</span></h3>': "Pensions\nAds",
    SOURCES: "First source\nSecond source",
    '<blockquote><a href="/said">A linked quotation</a></blockquote>': "A linked quotation",
    '<span class="ad">Buy now</span><div class="share-bar">Share</div><p>Stays</p>': "Stays",
}


@pytest.mark.parametrize("part", ARTICLE_PARTS)
def test_keeps_article_content_despite_misleading_attributes_and_links(part):
    html = f"<nav>Menu</nav><article><h1>Title</h1><p>Some words of text</p>{part}</article>"
    assert (
        extract_without_template(html)
        == f"Title\nSome words of text\n{ARTICLE_PARTS[part]}"
    )


@pytest.mark.parametrize(
    "frame",
    [
        '<div><h1>Title</h1><div class="lead">The lead.</div><div class="body">{}</div></div>',
        '<h1>Title</h1><div><p class="lead">The lead.</p><div class="body">{}</div></div>',
        '<article><h1>Title</h1><div class="lead">The lead.</div><div>{}</div></article>',
        "<article><header><h1>Title</h1><p>by N</p><p>The lead.</p></header>{}</article>",
    ],
)
def test_keeps_lead_paragraph_next_to_much_longer_body(frame):
    body = [generate_line(seed, 80) for seed in range(3)]
    html = frame.format("".join(f"<p>{paragraph}</p>" for paragraph in body))
    assert extract_without_template(f"<div>Top</div>{html}<div>End</div>") == "\n".join(
        ["Title", "The lead.", *body]
    )


def test_template_removes_boilerplate_but_keeps_article_structure(spark):
    rows, expected = [], {}
    for page_id in range(100):
        part = list(ARTICLE_PARTS)[page_id % len(ARTICLE_PARTS)]
        quotation = ["Words that eight authors quote"] if page_id < 8 else []
        html = f"""<article><h1>Dish {page_id}</h1><h2>Ingredients</h2>
            <table><tr><th>Name<th>Amount<tr><td>{generate_line(page_id, 3)}<td>{page_id} g</table>{part}
            {"".join(f"<div class=quoted>{text}</div>" for text in quotation)}
            <section class="related-work"><h2>Related work</h2><p>{generate_line(page_id, 50)}</section>
            <div class="outbrain-widget">{generate_line(-page_id, 9)}</div><h4>Be told</h4>
            <div class=x>{BOILERPLATE_NOTICE}</div></article>"""
        rows.append((page_id, "http://a.org/", html))
        outline = [
            f"Dish {page_id}",
            "Ingredients\nName\nAmount",
            generate_line(page_id, 3),
            f"{page_id} g",
        ]
        section = ["Related work", generate_line(page_id, 50)]
        expected[page_id] = "\n".join(
            [*outline, ARTICLE_PARTS[part], *quotation, *section]
        )
    extracted = extract_main_text(make_pages_df(spark, rows)).collect()
    assert {row.page_id: row.text for row in extracted} == expected


def test_equivalence_classes_match_explicit_occurrence_vectors(spark):
    html_pages = [
        make_site_page(list(LAYOUTS)[page_id % 3], page_id)[0]
        for page_id in range(100, 160)
    ]
    pages_df = make_pages_df(
        spark,
        [(page_id, "http://a.org/", html) for page_id, html in enumerate(html_pages)],
    )
    template_rows = deduce_templates(pages_df).collect()
    vectors = defaultdict(lambda: [0] * len(html_pages))
    for page_id, html in enumerate(html_pages):
        page = parse_page(html, template_rows[0].site)
        for role, role_info in page.roles.items():
            vectors[role][page_id] = role_info.count
        for block in page.blocks:
            vectors[hash_token(block.role, block.text)][page_id] += 1
    classes = {
        (row.class_id, tuple(vectors[row.token]))
        for row in template_rows
        if row.class_id
    }
    assert (
        len(classes) == len(dict(classes)) == len({vector for _, vector in classes}) > 5
    )
    assert all(row.pages == sum(map(bool, vectors[row.token])) for row in template_rows)


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "</i>", "<a b='", "<", "<!--", "<li><b>x"]
)
def test_malformed_markup_takes_linear_time(piece):
    start_time = time.process_time()
    extract_without_template(piece * 50_000)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("broadcast_bytes", [-1, shared.BROADCAST_BYTES])
def test_templates_extract_exact_article_from_unseen_pages(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(shared, "BROADCAST_BYTES", broadcast_bytes)
    pages = {
        (page_id, f"https://{layout}.example.org/{page_id}"): make_site_page(
            layout, page_id
        )
        for layout in LAYOUTS
        for page_id in range(100, 140)
    }
    pages_df = make_pages_df(spark, [(*key, html) for key, (html, _) in pages.items()])
    templates_df = deduce_templates(pages_df.filter("page_id < 130"))
    extracted = extract_main_text(pages_df, templates_df).collect()
    assert {row[:2]: row.text for row in extracted} == {
        key: page[1] for key, page in pages.items()
    }
    assert templates_df.filter("is_record AND class_id != parent_class").count() >= 3
    assert (
        sum(extract_without_template(html) != text for html, text in pages.values())
        >= 40
    )


@pytest.mark.parametrize(
    "footer", ["", f"<footer>{BOILERPLATE_NOTICE} Edition {{}}</footer>"], ids=bool
)
def test_infers_template_for_layout_on_five_percent_of_host_pages(spark, footer):
    pages = {
        n: make_site_page("labelled" if n % 20 else "obscure", n) for n in range(600)
    }
    rows = [
        (n, "http://a.org/", html + footer.format(n % 20 > 0))
        for n, (html, _) in pages.items()
    ]
    pages_df = make_pages_df(spark, rows)
    extracted = {row.page_id: row.text for row in extract_main_text(pages_df).collect()}
    assert [n for n, (_, text) in pages.items() if extracted[n] != text] == []


def test_rare_layout_yields_same_text_on_shared_and_dedicated_hosts(spark):
    html_by_id = {
        n: make_site_page("labelled" if n % 20 else "obscure", n)[0] for n in range(100)
    }
    rare_page_ids = range(0, 100, 20)
    rows = [(n, "http://a.org/", html) for n, html in html_by_id.items()]
    rows += [(n, "http://b.org/", html_by_id[n]) for n in rare_page_ids]
    texts = {
        row[:2]: row.text
        for row in extract_main_text(make_pages_df(spark, rows)).collect()
    }
    for n in rare_page_ids:
        assert (
            texts[n, "http://a.org/"]
            == texts[n, "http://b.org/"]
            != extract_without_template(html_by_id[n])
        )


def test_extracts_main_text_when_large_template_is_split(spark, monkeypatch):
    monkeypatch.setattr(shared, "BROADCAST_BYTES", -1)
    pages = {
        (n, "http://a.org/"): make_site_page(list(LAYOUTS)[n % 4], n)
        for n in range(100, 220)
    }
    pages |= {
        (n, "http://b.org/"): make_site_page("obscure", n) for n in range(100, 130)
    }
    pages_df = make_pages_df(
        spark, [(*key, html) for key, (html, _) in pages.items()] * 2
    )
    templates_df = deduce_templates(pages_df)
    small_size, large_size = sorted(
        size for _, size in templates_df.groupBy("site").count().collect()
    )
    assert small_size < large_size
    monkeypatch.setattr(html_templates, "WHOLE_TEMPLATE_TOKENS", small_size)
    extracted = extract_main_text(pages_df, templates_df).collect()
    expected = [(*key, text) for key, (_, text) in pages.items()] * 2
    assert sorted_tuples(row[:3] for row in extracted) == sorted_tuples(expected)


def test_blockquote_shared_by_two_articles_is_not_boilerplate(spark):
    quotation = "Words that two authors quote"
    rows = []
    expected = {}
    for page_id in range(100, 140):
        html, expected[page_id] = make_site_page("labelled", page_id)
        if page_id < 102:
            ad_tag = '<div class="ad">'
            html = html.replace(ad_tag, f"<blockquote>{quotation}</blockquote>{ad_tag}")
            expected[page_id] += f"\n{quotation}"
        rows.append((page_id, "http://a.org/", html))
    extracted = extract_main_text(make_pages_df(spark, rows)).collect()
    assert {row.page_id: row.text for row in extracted} == expected


def test_duplicate_pages_and_shared_paragraphs_are_not_boilerplate(spark):
    html, text = make_site_page("labelled", 101)
    shared_paragraph = "<p>A paragraph that several articles quote</p>"
    rows, expected = [], []
    for page_id in range(100, 130):
        page_html, page_text = make_site_page(
            "labelled", page_id if page_id % 3 else 101
        )
        if page_id % 2:
            page_html = page_html.replace(
                '<div class="ad">', f'{shared_paragraph}<div class="ad">'
            )
            page_text += f"\n{shared_paragraph[3:-4]}"
        rows += [(page_id, "http://a.org/", f"{html}<!-- {page_id} -->")]
        rows += [(page_id, "http://b.org/", f"{page_html}<!-- {page_id} -->")]
        expected += [
            (page_id, "http://a.org/", text),
            (page_id, "http://b.org/", page_text),
        ]
    extracted = extract_main_text(make_pages_df(spark, rows)).collect()
    assert sorted_tuples(row[:3] for row in extracted) == sorted_tuples(expected)


def test_returns_one_row_per_edge_case_page(spark):
    cases = [
        (None, None, None, ""),
        (1, "http://a.org/", "", ""),
        (1, None, "<p>😀 é</p>", "😀 é"),
        (2, "no scheme", "<p>" + LONG_TEXT.replace("\n", "<p>"), LONG_TEXT),
    ] * 2
    extracted_df = extract_main_text(
        with_conflicting_columns(make_pages_df(spark, [case[:3] for case in cases]))
    )
    assert sorted_tuples(extracted_df.collect()) == sorted_tuples(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_query_recovers_source_documents_from_sample_pages(spark, small_dir):
    texts = {
        row.text
        for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    }
    extracted = page_main_text(spark, small_dir).collect()
    assert len(extracted) == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    assert all(row.text.partition("\n")[2] in texts for row in extracted)
