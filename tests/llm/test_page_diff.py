"""Tests for main-text extraction. All pages and hosts are synthetic."""

from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows
from tillmark.llm import page_diff
from tillmark.llm.html_lines import LineRole, page_lines
from tillmark.llm.page_diff import lcs_indices, extract_main_text
from tillmark.sources.tables import create_literal_table


def pages(spark, rows):
    return create_literal_table(spark, rows, "page_id long, url string, html string")


def plain_page(section: str, *blocks: str) -> str:
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    return "".join(
        f"<div>{block}</div>"
        for block in (f"Welcome to {section}", "Start Search", *blocks, "Imprint")
    )


def lcs_length(first: list, second: list) -> int:
    row = [0] * (len(second) + 1)
    for item in first:
        prev_row, row = row, [0]
        for column, other in enumerate(second):
            row.append(
                prev_row[column] + 1
                if item == other
                else max(row[-1], prev_row[column + 1])
            )
    return row[-1]


@settings(max_examples=400)
@given(
    st.lists(st.integers(0, 4)),
    st.lists(st.integers(0, 5)),
    st.sampled_from([4, 1 << 26]),
)
def test_lcs_indices_returns_longest_common_subsequence(first, second, table_bits):
    with patch.object(page_diff, "_MOST_TABLE_BITS", table_bits):
        indices = lcs_indices(first, second)
        second_iter = iter(second)
    assert indices == sorted(set(indices))
    assert all(first[index] in second_iter for index in indices)
    assert len(indices) == lcs_length(first, second)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<title>T</title><script>a='</p>b'</script><style>p{}</style><p>A &amp;\n <b>B</b>c&#33;<!-- x -->",
            ["A & Bc!"],
        ),
        (
            "<nav>Menu</nav><p>Text<div class='top-ad'>Buy</div><form>Name</form><aside>More</aside>",
            ["Text"],
        ),
        (
            "<article><header><h1>Title</h1></header><p><b>One<br><p>Two<div id=comments><p>Hi",
            ["Title", "One", "Two"],
        ),
        (
            "<div class='has-sidebar'><p>Text</p><p hidden>No</p><li><a href=/>Home</a></div>",
            ["Text"],
        ),
        (
            "<div>Tip</div><form><main><p>The long article</p></main></form>",
            ["The long article"],
        ),
        (
            "<p class=notice>Closed<p>1 < 2 <![odd]> &#" + "9" * 5_000 + ";</i></div>",
            ["1 < 2 �"],
        ),
        ("<div>" * 20_000 + "Deep", ["Deep"]),
    ],
    ids=["markup", "furniture", "article", "layout", "main", "broken", "deep"],
)
def test_page_lines_detects_boilerplate_from_markup(html, expected):
    assert [
        line.text for line in page_lines(html) if line.role != LineRole.FURNITURE
    ] == expected


@pytest.mark.parametrize("use_markup", [True, False])
def test_page_diff_removes_per_section_templates(spark, any_size, use_markup):
    rows, expected = [], []
    for page_id in range(300):
        host = "big.example" if page_id % 3 else "small.example"
        section = ("news", "shop")[page_id % 2]
        article = [f"Title {page_id}", f"The story of page {page_id}."]
        rows.append(
            (
                page_id,
                f"https://{host}/{section}/{page_id}",
                plain_page(f"{host} {section}", *article),
            )
        )
        expected.append((page_id, "\n".join(article)))
    assert (
        collect_sorted_rows(
            extract_main_text(pages(spark, rows), use_markup=use_markup),
            "page_id",
            "text",
        )
        == expected
    )


def test_drops_unmarked_trailing_comments_without_truncating_at_inline_ad(spark):
    html = """<div class=a><h1>Title {0}</h1><p>First part of story {0}.</p><div>Buy now</div><p>Rest {0}.</p></div>
        <div>What readers say</div><div class=b><p>Remark on {0}</p></div>"""
    rows = [
        (page_id, f"http://a.example/{page_id}", html.format(page_id))
        for page_id in range(3)
    ]
    expected = [
        (page_id, f"Title {page_id}\nFirst part of story {page_id}.\nRest {page_id}.")
        for page_id in range(3)
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages(spark, rows)), "page_id", "text")
        == expected
    )


def test_preserves_article_text_with_duplicate_pages_and_shared_paragraphs(spark):
    duplicate_html = plain_page("a", "Fetched twice")
    shared_template = "<article><p>Both quote this.</p><p>{}</p></article>"
    rows = [
        (0, "http://a.example/0", plain_page("a", "Before")),
        (1, "http://a.example/1", duplicate_html),
        (2, "https://A.example:443/1?from=feed", duplicate_html),
        (3, "http://a.example/2", plain_page("a", "After")),
        (4, "http://b.example/1", shared_template.format("First")),
        (5, "http://b.example/2", shared_template.format("Second")),
    ]
    texts = [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages(spark, rows)), "page_id", "text"
        )
    ]
    assert texts == [
        "Before",
        *["Fetched twice"] * 2,
        "After",
        "Both quote this.\nFirst",
        "Both quote this.\nSecond",
    ]


def test_returns_one_row_per_input_row_for_edge_cases(spark):
    long_page_lines = [f"Line {i}" for i in range(30_000)]
    rows = [
        (None, None, "<p>Bare"),
        (1, "", None),
        (2, "c.example", "<p>Same"),
        (2, "c.example", "<p>Same"),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(
            pages(spark, [*rows, (3, "%%", "<p>".join(long_page_lines))])
        )
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (None, "Bare"),
        (1, ""),
        (2, "Same"),
        (2, "Same"),
        (3, "\n".join(long_page_lines)),
    ]
    assert extract_main_text(pages(spark, [])).count() == 0
