"""Tests for main-text extraction on synthetic websites."""

import html as markup
import json
import re
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from parcelspec.llm.page_trees import LAYOUT_TAGS, parse_page
from parcelspec.llm.wrappers import (
    apply_wrappers,
    extract_main_text,
    induce_wrappers,
    parse_pages,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import prose, with_conflicting_columns
from tests.making import make_df

pytestmark = pytest.mark.together

# `{noise}` and `{links}` vary between pages, and `{notice}` appears on only some pages.
LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1></header>
        {body}<div class="ad-slot">{noise}</div><p>Thanks for reading!</p>{more}<footer>{noise}</footer>
        <section><article><p>{noise}</p></article></section></article><aside>{noise}</aside></main>""",
    "named": """<div class="page has-sidebar"><div id="cookieNotice">{noise}</div><div class="post-7"><h1>{title}</h1>
        <div class="text">{body}{more}</div></div><div id="comments"><p>{noise}</p><p>{noise}</p></div></div>""",
    "nameless": """{notice}<div>Welcome to our site, where every day brings a new story.</div><div>{links}</div>
        <div><div><h1>{title}</h1></div><div>{body}<div>Subscribe today for less.</div>{more}</div></div>
        <div><div>A reader: {noise}</div></div><div>All rights reserved.</div>""",
    "tables": """<table><tr><td colspan=2>The Site<tr><td>{links}<td><h2>{title}</h2>{body}{more}<td>{noise}</table>""",
    "flat": """<p>The Site</p>{links}<h1>{title}</h1>{body}<form><input>{noise}</form>{more}<p>Contact us.</p>""",
    "blog": """<form><div class="entry tag-social"><header><h1>{title}</h1></header>{body}{more}
        <div><h3>2 Comments</h3><div>{noise}</div><div>{noise}</div></div></div><div>{noise}</div></form>""",
    "unnamed thread": """<div><h1>{noise}</h1></div><div><h3>{title}</h3>{body}{more}
        <div><div>{reader}<p>{noise}</p></div><div>{reader} again<p>{noise}</p></div></div></div>""",
    "no heading": """<div>The Site</div><div><p>{title}</p>{body}{more}</div><div>{noise}</div>""",
}


def page(rng, layout):
    """Generate a page and return its HTML and expected article text."""
    title, *blocks = (prose(rng, n_words) for n_words in (5, *[40] * rng.randint(2, 6)))
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{block}</p>" for block in blocks[:-1]),
        more=f"<ul><li>{blocks[-1]}</ul>",
        noise=prose(rng, 8),
        reader=f"reader {rng.random():.4f}",
        links=" | ".join(
            f'<a href="/{n}">{prose(rng, 2)}</a>' for n in range(rng.randint(3, 6))
        ),
        notice=rng.choice(["", '<div class="x1">Closed on Sunday.</div>']),
    )
    return (
        f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{html}",
        "\n".join([title, *blocks]),
    )


def run_extraction(spark, rows):
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    return extract_main_text(pages_df.repartition(3))


def assert_extracted_texts(spark, cases):
    """Assert that extraction returns the expected text for each (url, html, expected text) case."""
    result_df = run_extraction(spark, [(7, url, html) for url, html, _ in cases])
    assert_rows_equal(result_df, [(7, url, text) for url, _, text in cases])


@pytest.mark.parametrize("host", ["{}.example", "all-in-one.example"])
def test_articles_are_extracted_from_every_layout(spark, host):
    rng = Random(1)
    cases = [
        (f"https://{host.format(n)}/", *page(rng, name))
        for n, name in enumerate(LAYOUTS)
        for _ in range(9)
    ]
    result_df = run_extraction(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    )
    assert_rows_equal(
        result_df, [(n, url, text) for n, (url, _, text) in enumerate(cases)]
    )


@pytest.mark.parametrize("told_apart_by", ["names", "nesting"])
def test_supports_many_templates_per_host(spark, told_apart_by):
    def render_page(template_id, story):
        class_names = (
            [f"kind{'x' * template_id}"]
            if told_apart_by == "names"
            else ["ab"[int(bit)] for bit in f"01{template_id:05b}"]
        )
        return (
            "".join(f"<div class={name}>" for name in class_names)
            + f"<p>Section {template_id}<p>{story}<p>Contact us."
        )

    stories = [prose(Random(n), 30) for n in range(125)]
    pages = [render_page(n % 25, story) for n, story in enumerate(stories)]
    # Give one page per template a DOM outline that no other page shares.
    pages[:25] = [f"<aside>Odd</aside>{html}" for html in pages[:25]]
    result_df = run_extraction(
        spark, [(n, "http://a.example", html) for n, html in enumerate(pages)]
    )
    assert_rows_equal(result_df.select("page_id", "text"), list(enumerate(stories)))


def test_page_with_unique_layout_uses_similar_template(spark):
    stories = [prose(Random(n), 30) for n in range(6)]
    pages = [
        f"<div><p>Motto<p>{story}</div><div>Contact us.</div>" for story in stories
    ]
    pages[0] += "<section>Odd</section>"
    result_df = run_extraction(
        spark, [(n, "http://a.example", html) for n, html in enumerate(pages)]
    )
    assert_rows_equal(result_df.select("page_id", "text"), list(enumerate(stories)))


@pytest.mark.parametrize("tag", ["p", "div"])
def test_stub_page_does_not_prevent_boilerplate_detection(spark, tag):
    cases = [
        (["Motto", f"story {n}", "Contact us."], f"story {n}") for n in range(1000)
    ]
    cases += [(["Not found"], "Not found")]
    pages = [
        "".join(f"<{tag}>{block}</{tag}>" for block in blocks) for blocks, _ in cases
    ]
    result_df = run_extraction(spark, [(7, "http://a.example", html) for html in pages])
    assert_rows_equal(result_df.select("text"), [(text,) for _, text in cases])


def test_counts_blocks_in_elements_missing_from_exemplar(spark):
    stories = [
        [f"Part {part} of story {n}." for part in range(n + 3)] for n in range(20)
    ]
    pages = [
        "".join(f"<div>{block}</div>" for block in [*story, "Contact us."])
        for story in stories
    ]
    result_df = run_extraction(
        spark,
        [(7, "http://a.example", html) for html in [*pages, "<div>Not found</div>"]],
    )
    assert_rows_equal(
        result_df.select("text"),
        [("\n".join(story),) for story in [*stories, ["Not found"]]],
    )


def test_keeps_duplicated_article_when_host_has_stub_page(spark):
    cases = [
        ("Title", "The very same long story on every page.", f"No. {n}")
        for n in range(30)
    ]
    cases += [("Oops", "Not found")]
    pages = [
        f"<h1>{title}</h1><p>{'<p>'.join(paragraphs)}" for title, *paragraphs in cases
    ]
    result_df = run_extraction(spark, [(7, "http://a.example", html) for html in pages])
    assert_rows_equal(
        result_df.select("text"), [("\n".join(blocks),) for blocks in cases]
    )


def test_templates_are_per_host_and_not_induced_from_duplicates(spark):
    def render_flat_page(story):
        return f"<p>Motto</p><p>{story}</p>"

    def render_near_duplicate(visitor_number):
        return f"<div><h1>Title</h1><p>The very same long story on every page.</p></div><div>No. {visitor_number}</div>"

    cases = [
        (f"http://user@A.example:80/{n}", render_flat_page(f"story {n}"), f"story {n}")
        for n in range(2)
    ]
    cases += [
        ("//a.example/other", "<section>unlike the rest</section>", "unlike the rest")
    ]
    cases += [("http://copies.example/", render_flat_page("story"), "Motto\nstory")] * 3
    cases += [
        (url, render_flat_page(url), f"Motto\n{url}")
        for url in (None, "no host", "http://alone.example")
    ]
    cases += [
        (
            "http://re.example",
            render_near_duplicate(n),
            "Title\nThe very same long story on every page.",
        )
        for n in range(6)
    ]
    assert_extracted_texts(spark, cases)


def test_pages_with_different_list_lengths_share_template(spark):
    def make_blocks(n):
        return [f"Story {n}.", *(f"Part {part} of {n}." for part in range(1 + 40 * n))]

    def render_page(lead, *parts):
        return f"<p>Motto<p>{lead}</p>{''.join(f'<div>{part}</div>' for part in parts)}<section>Imprint</section>"

    result_df = run_extraction(
        spark, [(n, "http://a.example", render_page(*make_blocks(n))) for n in range(3)]
    )
    assert_rows_equal(
        result_df.select("text"), [("\n".join(make_blocks(n)),) for n in range(3)]
    )


# Article markup that resembles boilerplate or template content, mapped to the expected text blocks.
BOILERPLATE_LOOKALIKE_CASES = {
    '<section id="social-history"><h2>Social history</h2><p>{a}</p></section>': [
        "Social history",
        "{a}",
    ],
    '<section id="cookies"><h2>Cookies</h2><p>{a}</p></section><p>{b}</p>': [
        "Cookies",
        "{a}",
        "{b}",
    ],
    '<p>It fell to <span class="share-price">{a}</span> <span class="ad">{b}</span></p>': [
        "It fell to {a} {b}"
    ],
    "<p class=x>See <a href=1>{a}</a>, <a href=2>{b}</a> and <a href=3>{a}</a></p>": [
        "See {a}, {b} and {a}"
    ],
    "<div><div><b>Step 1</b><p>{a}</p></div><div><b>Step 2</b><p>{b}</div></div>": [
        "Step 1",
        "{a}",
        "Step 2",
        "{b}",
    ],
    "<div><div>1 {a} x<p>{a}</p></div><div>2 {b} x<p>{b}</div></div>": [
        "1 {a} x",
        "{a}",
        "2 {b} x",
        "{b}",
    ],
    "<table><tr><th>Item<th>State<tr><td>{a}<td>In stock</table>": [
        "Item",
        "State",
        "{a}",
        "In stock",
    ],
    "<ul><li>{a}<li><a href=1>{b}</a> <a href=2>{a}</a><li>Salt</ul>": [
        "{a}",
        "{b} {a}",
        "Salt",
    ],
    "<div><h3>More on {a}</h3><ul><li><a href=1>{a}</a><li><a href=2>{b}</a></ul></div><p>{b}</p>": [
        "{b}"
    ],
}


@pytest.mark.parametrize(
    "opening", ['<article class="post comments-open"><h2>{}</h2>', "<div><h1>{}</h1>"]
)
def test_keeps_article_content_that_resembles_boilerplate(spark, opening):
    rng, cases = Random(2), []
    for host, (fragment, blocks) in [
        *enumerate(BOILERPLATE_LOOKALIKE_CASES.items())
    ] * 10:
        title, lead, a, b = (prose(rng, n_words) for n_words in (4, 30, 12, 12))
        html = f"<div>The Site</div>{opening.format(title)}<p>{lead}</p>{fragment.format(a=a, b=b)}"
        cases.append(
            (
                f"http://{host}.example",
                html,
                "\n".join([title, lead, *blocks]).format(a=a, b=b),
            )
        )
    assert_extracted_texts(spark, cases)


# Common site-builder layouts, mapped to the expected fields. `t` to `w` are titles; `a` to `c` are paragraphs.
SITE_BUILDER_CASES = {
    "<form><article><h2>{t}</h2><p>{a}<p>{b}</article><div>Imprint</div></form>": "tab",
    "<form><div><h2>{t}</h2><p>{a}<p>{b}</div><div>Imprint</div></form>": "tab",
    "<article class=page><article class=post><h2>{t}</h2><p>{a}<p>{b}</article></article>": "tab",
    "<article><h1>{t}</h1><article class=body><p>{a}<p>{b}</article></article>": "tab",
    "<div class=layout-right-sidebar><div><h2>{t}</h2><p>{a}<p>{b}</div><div class=sidebar><p>{c}</div></div>": "tab",
    "<div class=content-sidebar-wrap><article><h2>{t}</h2><p>{a}<p>{b}</article><aside><p>{c}</aside></div>": "tab",
    "<div class='widget Blog'><div class=post><h3>{t}</h3><div class=post-body>{a}<br><br>{b}</div></div></div>": "tab",
    "<article><h1>{t}</h1><div class=text-widget><p>{a}</div><div class=text-widget><p>{b}</div></article>": "tab",
    "<nav><a href=/>Home</a> <a href=/a>About</a><div><h2>{t}</h2><p>{a}<p>{b}</div>": "tab",
    "<header>The Site<article><h2>{t}</h2><p>{a}<p>{b}</article>": "tab",
    "<main><h1>{t}</h1><article><h2>{u}</h2><p>{a}</article><article><h2>{v}</h2><p>{b}</article></main>": "tuavb",
    "<main><header><h1>{t}</h1><p>{a}</p></header><article><p>{b}<p>{c}</article><div>{u}</div></main>": "tabc",
    "<div><h1>{t}</h1><article><p>{a}<p>{b}</article></div>": "tab",
    "<article><div class=hero-banner><h1>{t}</h1></div><p>{a}<p>{b}</article>": "tab",
    "<div><div class=intro><h1>{t}</h1><p>{a}<p>{b}</div><div class=story-body><p>{c}</div></div>": "tabc",
    "<main><div><h1>{t}</h1><p>{a}<p>{b}</div><div><h2>{u}</h2><p>{c}</div></main>": "tabuc",
    "<div><h1>{u}</h1></div><div><p>{v}</div><article><h2>{t}</h2><p>{a}<p>{b}</article>": "tab",
    "<div><h1>{t}</h1><p>{a}<p>{b}</div><div><article><h3><a href=x>{u}</a></h3><p>{c}</article></div>": "tab",
    "<article><h1>{t}</h1><p>{a}</p><div><div><b>{u}</b><p>{b}</div><div><b>{v}</b><p>{c}</div></div>": "taubvc",
    "<div><h1>{t}</h1><p>{a}</p><div><div class=card>{u}<p>{b}</div><div class=card>{v}<p>{c}</div></div>": "taubvc",
    "<article><h1>{t}</h1><p>{a}<blockquote><p>{b}</p><footer>{u}</footer></blockquote><footer>{v}</footer>": "tabu",
    "<article><h1>{t}</h1><p>{a}</p><video src=x>Cannot play {u}</video><p>{b}</article>": "tab",
    "<article><h1>{t}</h1><p>{a}<div class=ad data-src=/ads/>{u}</div><p>{b}</article>": "tab",
    "<div><h1>{t}</h1><p>{a}</p><ol class=commentlist><li><p>{b}<li><p>{c}</ol></div>": "ta",
    "<div><h1>{t}</h1><p>{a}</p><div class=comment-body><p>{b}</div><div class=commentText>{c}</div></div>": "ta",
    "<article><h1>{t}</h1><section><article><p>{a}</article><article><p>{b}</article></section></article>": "t",
    "<article><h1>{t}</h1><img src=x><div class=entry-footer>{a}</div></article>": "t",
    "<div><h2>{t}</h2><p>{u}</div><div class=right-sidebar><h2>{v}</h2><p>{a}<p>{b}</div>": "tu",
    "<aside><h3>{v}</h3><p>{a}</aside><div class=sidebar><h3>{w}</h3><p>{b}</div><div class=site-footer>{c}": "",
}
# Same format as above, for layouts that are ambiguous when only one page is available.
REPEATED_CONTENT_CASES = {
    "<header><p>The Site<h1>{t}</h1></header><main><p>{a}<p>{b}</main>": "tab",
    "<header><h1>The Site</h1><p>{u}</header><main><p>{a}<p>{b}</main>": "ab",
    "<form><div><span>{t}</span><p>{a}<p>{b}</div></form>": "tab",
    "<article><h1>{t}</h1><p>{a}</p><div><div>{u} wrote<p>{b}</div><div>{v} wrote<p>{c}</div></div></article>": "ta",
    "<div class=widget><h3>{t}</h3><div>{a}<br>{b}</div></div><div class=widget><h3>About</h3>Just me.</div>": "tab",
    "<div><div><h1>{t}</h1><p>{a}<p>{b}</div><div><h2>{u}</h2><p>{c}</div></div>": "tabuc",
    "<div><div><h2>{t}</h2><p>{a}<p>{b}</div><div><h3>{u}</h3><p>{v}</div></div>": "tabuv",
    "<div><div><h1>{t}</h1><p>{a}<p>{b}</div><div><h2>Tip of the day</h2><p>{c}</div></div>": "tab",
    "<div><div><h1>{t}</h1><p>{a}<p>{b}</div><div><h2><a href=x>{u}</a></h2><p>{c}</div></div>": "tab",
    "<div><div><h1>{t}</h1><p>{a}<p>{b}</div><div><h4>{u}</h4><p>{c}</div></div>": "tab",
    "<div><div><h1>{t}</h1><p>{a}<p>{b}</div><div><h2>{u} wrote</h2><p>{c}</div></div>": "tab",
    "<div><div><h1>{t}</h1><p>{a}<p>{b}</div><div><h2>Thoughts on {t}</h2><p>{c}</div></div>": "tab",
}


@pytest.mark.parametrize("pages", [1, 2, 10])
def test_extracts_full_article_from_boilerplate_like_containers(spark, pages):
    rng, cases = Random(pages), []
    layouts = (
        SITE_BUILDER_CASES | REPEATED_CONTENT_CASES if pages > 1 else SITE_BUILDER_CASES
    )
    for host, (layout, expected_fields) in [*enumerate(layouts.items())] * pages:
        fields = {name: prose(rng, 4)[:-1] for name in "tuvw"} | {
            name: prose(rng, 35) for name in "abc"
        }
        html = f"<div><a href=/>Home</a> | <a href=/about>About</a></div>{layout.format(**fields)}"
        cases.append(
            (
                f"http://{host}.example",
                html,
                "\n".join(map(fields.get, expected_fields)),
            )
        )
    assert_extracted_texts(spark, cases)


def test_removes_constant_text_given_two_or_more_pages_except_common_phrases(spark):
    rng, cases = Random(3), []
    lines_by_host = {
        n_pages: ["Subscribe today."] * n_pages for n_pages in (2, 3, 4, 5, 6, 40)
    }
    lines_by_host |= {
        "chance": ["So it goes."] * 2,
        "elsewhere": ["So it goes.", "So be it.", "So what."] * 3,
    }
    for host, line in (
        (host, line) for host, lines in lines_by_host.items() for line in lines
    ):
        blocks = [prose(rng, 4), prose(rng, 30), line, prose(rng, 30)]
        text = "\n".join(block for block in blocks if block != "Subscribe today.")
        cases.append(
            (
                f"http://{host}.example",
                "<article><h1>{}</h1><p>{}<p>{}<p>{}".format(*blocks),
                text,
            )
        )
    assert_extracted_texts(spark, cases)


def test_removes_unlabelled_slot_with_rotating_ads(spark):
    rng = Random(4)
    ads = [prose(rng, 50) for _ in range(3)]
    stories = [[prose(rng, 20) for _ in "abc"] for _ in range(12)]
    pages = [
        f"<h1>{a}</h1><p>{b}</p><div>{ads[n % 3]}</div><p>{c}"
        for n, (a, b, c) in enumerate(stories)
    ]
    result_df = run_extraction(spark, [(7, "http://a.example", html) for html in pages])
    assert_rows_equal(
        result_df.select("text"), [("\n".join(story),) for story in stories]
    )


def test_removes_rotating_ads_with_headings(spark):
    rng = Random(6)
    ads = [f"<h2>{prose(rng, 3)}</h2><p>{prose(rng, 30)}" for _ in range(3)]
    stories = [[prose(rng, 20) for _ in "abc"] for _ in range(12)]
    pages = [
        f"<div><h1>{a}</h1><p>{b}<p>{c}</div><div>{ads[n % 3]}"
        for n, (a, b, c) in enumerate(stories)
    ]
    assert_extracted_texts(
        spark,
        [
            ("http://a.example", html, "\n".join(story))
            for html, story in zip(pages, stories)
        ],
    )


def test_slot_statistics_and_constants_match_reference_counts(spark):
    rng = Random(5)
    cells = [
        [
            "Motto",
            "Mostly" if n else "Once",
            "Often" if n % 5 else "Seldom",
            rng.choice("abc") * 7,
            f"Story {n}",
        ]
        for n in range(20)
    ]
    pages = [
        "".join(f"<div>{cell}</div>" for cell in page_cells) for page_cells in cells
    ]
    pages_df = make_df(
        spark,
        "page_id long, url string, html string",
        [(7, "//a.example", html) for html in pages * 2],
    )
    (wrapper,) = induce_wrappers(parse_pages(pages_df.repartition(3))).collect()
    for slot, column in zip(
        sorted(json.loads(wrapper.slots), key=lambda entry: entry["slot"]),
        zip(*cells),
        strict=True,
    ):
        constants = [cell for cell, count in Counter(column).items() if count >= 18]
        varying = [cell for cell in column if cell not in constants]
        assert slot.get("constants", []) == [
            parse_page(cell)[0].blocks[0].digest for cell in constants
        ]
        assert (slot["pages"], slot["prose"]) == (20, len("".join(varying)) / 20)
        assert slot["fresh"] == len("".join(set(varying))) / 20


def extract_sample_article(html):
    blocks = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    )
    return "\n".join(
        filter(None, (" ".join(markup.unescape(block).split()) for block in blocks))
    )


def test_sample_pages_without_semantic_markup_require_wrappers(spark, samples):
    pages = pq.read_table(samples / "sf0.1" / "pages.parquet").to_pylist()
    layout_tag_pattern = re.compile(f"<(/?)(?:{'|'.join(LAYOUT_TAGS)})(?: [^>]*)?>")
    rows = [
        (page["page_id"], page["url"], layout_tag_pattern.sub(r"<\1div>", page["html"]))
        for page in pages
    ]
    trees_df = parse_pages(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    wrappers_df = induce_wrappers(trees_df)
    expected = {page["page_id"]: extract_sample_article(page["html"]) for page in pages}

    def count_mismatches(known_wrappers_df):
        return sum(
            row.text != expected[row.page_id]
            for row in apply_wrappers(trees_df, known_wrappers_df).collect()
        )

    assert count_mismatches(wrappers_df) == 0 < count_mismatches(wrappers_df.limit(0))


def test_aligns_deeply_nested_pages_and_long_tables_without_truncation(spark):
    cases = []
    for n in range(3):
        parts = [f"Part {part} of story {n}." for part in range(n + 2)]
        divs = "".join(f"<div>{part}</div>" for part in [*parts, "Imprint"])
        cases.append(
            (
                "//deep.example",
                f"{'<div>' * 5000}<nav>Menu {n}</nav>{divs}<footer>{n}",
                "\n".join(parts),
            )
        )
        cells = [
            (f"Item {n}-{row}", Random(row + n).choice(["In stock", "Sold out"]))
            for row in range(5000 - 70 * n)
        ]
        table = "".join(f"<tr><td>{item}<td>{state}" for item, state in cells)
        cases.append(
            (
                "//wide.example",
                f"<h1>{n}</h1><table>{table}",
                "\n".join([str(n), *map("\n".join, cells)]),
            )
        )
    assert_extracted_texts(spark, cases)


def test_extracts_full_article_from_standalone_pages(spark):
    lines = [f"Line {n}." for n in range(5000)]
    assert_extracted_texts(
        spark,
        [
            (
                None,
                "<title>Big news - Us</title><h1>Big news</h1><article>Story.</article><p>Imprint",
                "Big news\nStory.",
            ),
            (
                None,
                "<div><h1>T</h1><p>A long lead.</div><div><p>A longer body.</div>",
                "T\nA long lead.\nA longer body.",
            ),
            (
                None,
                "<article><h1>T</h1><p>One, two.<div class=notice>Cookies!</div><p>Three.",
                "T\nOne, two.\nThree.",
            ),
            (
                None,
                "<div>Long words about the site.</div><main><p>Short.</main>",
                "Short.",
            ),
            (None, "<div>".join(["", *lines]), "\n".join(lines)),
        ],
    )


def test_handles_edge_case_pages(spark):
    blocks = [prose(Random(n), 12) for n in range(6000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>x</nav>", ""),
        ("plain  text", "plain text"),
        ("<div>" * 5000 + "x", "x"),
    ]
    cases += [
        ("<a " * 50_000, ""),
        ("".join(f"<div>{block}</div>" for block in blocks), "\n".join(blocks)),
    ]
    rows = [
        (n or None, f"http://host{n}.example", html)
        for n, (html, _) in enumerate(cases)
    ]
    assert_rows_equal(
        run_extraction(spark, rows),
        [(*row[:2], text) for row, (_, text) in zip(rows, cases)],
    )


def test_handles_empty_input(spark):
    assert run_extraction(spark, []).collect() == []
