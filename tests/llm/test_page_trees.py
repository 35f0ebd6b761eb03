"""Test HTML parsing and DOM tree matching on synthetic pages."""

from random import Random
from time import process_time

import pytest

from parcelspec.llm.page_trees import NAMED, parse_page
from parcelspec.llm.tree_matching import UNPAIRED, match_trees, place_nodes


def align_block_texts(page_html, exemplar_html, match_fn=match_trees):
    (page, page_texts), (exemplar, exemplar_texts) = parse_page(page_html), parse_page(
        exemplar_html
    )
    matches = match_fn(page, exemplar)
    text_by_node = {
        block.node: text for block, text in zip(exemplar.blocks, exemplar_texts)
    }
    return [
        (text, text_by_node.get(matches[block.node]))
        for block, text in zip(page.blocks, page_texts)
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a &amp;lt; b&#33;&nbsp; &eacute;\n<b>c</b>d<br>e",
            ["a &lt; b! é cd", "e"],
        ),
        ("<p><b>open<p>1 < 2</P></b></div>stray", ["open", "1 < 2", "stray"]),
        (
            '<script>"</p>x"</script><STYLE>p{}</STYLE><!-- <p>x --><p title="a>b">kept<!-- open',
            ["kept"],
        ),
        (
            "<p>a<span style='display: none'><span>x</span>x</span> b<button>x</button><p hidden>x<p>c",
            ["a b", "c"],
        ),
        (
            '<pre><span class="comment"># kept</span></pre><nav><li class="share">x<li>y</nav>',
            ["# kept", "x", "y"],
        ),
        (
            '<p>Read <a href="a">this</a> and <a href="b">that</a>.',
            ["Read this and that."],
        ),
    ],
)
def test_parse_page_extracts_visible_text(html, blocks):
    assert parse_page(html)[1] == blocks


def test_last_significant_word_of_class_name_determines_boilerplate():
    boilerplate_classes = [
        "ad",
        "ad-slot-2",
        "x cookieNotice",
        "user_comments",
        "sidebar-left",
    ]
    other_classes = [
        "social-history",
        "share-price",
        "comments-open",
        "has-sidebar",
        "ad-hoc",
        "box",
        "",
    ]
    flagged = [
        name
        for name in boilerplate_classes + other_classes
        if NAMED in parse_page(f'<div class="{name}">x')[0].shape.marks
    ]
    assert flagged == boilerplate_classes


def test_matching_preserves_order_and_pairs_identical_siblings():
    page_html = "<div>new</div><div>same</div><section>a</section><ul><li>b</ul>"
    exemplar_html = "<ul><li>c</ul><div>same</div><section>d</section>"
    assert align_block_texts(page_html, exemplar_html) == [
        ("new", None),
        ("same", "same"),
        ("a", "d"),
        ("b", None),
    ]


def test_extra_repeated_nodes_reuse_previous_sibling_match():
    page_html, exemplar_html = (
        "".join(f"<div>{text}</div>" for text in texts) for texts in ("abxyc", "abc")
    )
    assert align_block_texts(f"{page_html}<p>z", exemplar_html, place_nodes) == [
        *zip("abxyc", "abbbc"),
        ("z", None),
    ]


def test_identical_children_of_wide_nodes_match_regardless_of_offset():
    shared, extra = (
        "".join(f"<div>{word} {n}</div>" for n in range(70))
        for word in ("same", "other")
    )
    assert [
        text == matched_text
        for text, matched_text in align_block_texts(extra + shared + extra, shared)
        if matched_text
    ] == [True] * 70


@pytest.mark.parametrize("seed", range(8))
def test_matching_size_equals_recursive_reference(seed):
    rng = Random(seed)
    fragments = [
        "<div>",
        "<section>",
        "</div>",
        "</div>",
        "</section>",
        "</section>",
        "<p>a",
        "<p>b",
        "<h2>c</h2>",
        "d",
    ]
    pages = [parse_page("".join(rng.choices(fragments, k=300)))[0] for _ in range(2)]
    left_tree, right_tree = (page.shape for page in pages)

    def max_matching_size(left, right):
        if left_tree.labels[left] != right_tree.labels[right]:
            return 0
        row = [0] * (len(right_tree.children[right]) + 1)
        for left_child in left_tree.children[left]:
            prev_row, row = row, [0]
            for j, right_child in enumerate(right_tree.children[right]):
                row.append(
                    max(
                        prev_row[j] + max_matching_size(left_child, right_child),
                        prev_row[j + 1],
                        row[-1],
                    )
                )
        return 1 + row[-1]

    pairs = {
        left: right
        for left, right in enumerate(match_trees(*pages))
        if right != UNPAIRED
    }
    assert len(pairs) == max_matching_size(0, 0) and list(pairs.values()) == sorted(
        set(pairs.values())
    )
    assert all(
        left_tree.labels[left] == right_tree.labels[right]
        for left, right in pairs.items()
    )
    assert all(
        pairs[left_tree.parents[left]] == right_tree.parents[right]
        for left, right in pairs.items()
        if left
    )


def test_matches_large_tables_with_repeated_cell_values_within_time_limit():
    def make_table_page(n_rows):
        rng = Random(n_rows)
        rows = (
            (f"{n_rows}-{i}", rng.randrange(900), rng.choice(["Yes", "No"]))
            for i in range(n_rows)
        )
        return parse_page(
            "<table>" + "".join("<tr><td>{}<td>{}<td>{}".format(*row) for row in rows)
        )[0]

    start_time = process_time()
    assert UNPAIRED not in match_trees(make_table_page(4900), make_table_page(5000))
    assert process_time() - start_time < 30
