"""Extract main text by diffing each page against a reference page with a nearby URL.

Pages on the same host that are close in path order usually share a template. Each page is paired with the nearest one
that does. Their text lines are aligned by longest common subsequence (LCS), and the shared lines are removed as
boilerplate. This requires no site-specific knowledge of the markup.

Diffing alone has two failure modes: it keeps boilerplate that varies between pages, such as ads and comments, and it
removes paragraphs that two articles happen to share. To correct these, markup that identifies a line as boilerplate or
article text overrides the diff. The article is also considered to end where the template resumes after the body text.
"""

from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.arrays import lengths_to_offsets, to_list_array
from tillmark.llm.html_lines import LineRole, page_lines
from tillmark.llm.saving import save, store
from tillmark.llm.tasks import Batches, split_batches_by_bytes, map_batches, map_groups
from tillmark.operators.joins import bloom_split, broadcast_if_small
from tillmark.operators.ranking import number_rows

_URL = r"^\s*(?:[a-zA-Z][\w+.-]*:)?(?://)?(?:[^/?#]*@)?([^/?#:]*)[^/?#]*([^#]*)"
_PARSED = """
    page_id long, url string,
    roles array<byte>, styles array<int>, hashes array<long>, sizes array<int>, lines array<string>"""
_PAGES_PER_RUN = 128
# Number of line labels that count as one row towards the broadcast threshold.
_LINES_PER_ROW = 64
# A reference page that leaves less than this fraction of a page's text is more likely a duplicate than a sibling page.
_LEAST_LEFT = 0.1
_MOST_TABLE_BITS = 1 << 26


def extract_main_text(
    pages: DataFrame, *, reach: int = 16, use_markup: bool = True
) -> DataFrame:
    """Return ``page_id``, ``url`` and each page's article ``text``, with one block per line in page order.

    Every input row produces one output row, even if its id is null or duplicated. Other columns are ignored, and null
    HTML yields an empty text. A page is never diffed against a duplicate of itself. If it has no reference page (no
    URL, or no other page on its host), only boilerplate identified by its markup is removed. Pairing shuffles line
    hashes rather than text.

    Args:
        reach: Number of pages on each side, in path order, to consider as the reference, for sites that mix templates.
        use_markup: Whether line roles declared in the markup override the diff.
    """

    def parse_pages(batches: Batches) -> Batches:
        for chunk in split_batches_by_bytes(batches, "html"):
            sources = (
                html.decode(errors="replace") for html in chunk["html"].to_pylist()
            )
            lines_by_page = [page_lines(source) for source in sources]
            offsets, all_lines = lengths_to_offsets(
                [len(lines) for lines in lines_by_page]
            ), list(chain.from_iterable(lines_by_page))
            hashes = np.array(
                [xxhash.xxh3_64_intdigest(line.text.encode()) for line in all_lines],
                np.uint64,
            )
            flat_columns = {
                "roles": np.array(
                    [
                        line.role if use_markup else LineRole.UNDECLARED
                        for line in all_lines
                    ],
                    np.int8,
                ),
                "styles": np.array([line.style for line in all_lines], np.uint32).view(
                    np.int32
                ),
                "hashes": hashes.view(np.int64),
                "sizes": np.array([len(line.text) for line in all_lines], np.int32),
                "lines": pa.array([line.text for line in all_lines], pa.string()),
            }
            list_columns = {
                name: to_list_array(values, offsets)
                for name, values in flat_columns.items()
            }
            yield pa.record_batch(
                {"page_id": chunk["page_id"], "url": chunk["url"], **list_columns}
            )

    html = F.coalesce("html", F.lit("")).cast("binary").alias("html")
    lines_df = map_batches(
        pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html),
        parse_pages,
        _PARSED,
    )
    parsed = store(
        lines_df.withColumn("row", F.monotonically_increasing_id()), "page-lines"
    ).frame

    labels = save(
        _detect_boilerplate(parsed.drop("lines"), reach),
        weight=F.sum(F.ceil(F.size("verdicts") / _LINES_PER_ROW)),
    )
    candidates, passthrough = bloom_split(parsed, labels.frame, ["row"])
    labelled = candidates.join(
        broadcast_if_small(labels.frame, labels.stats["weight"] or 0), "row", "left"
    )
    all_pages = labelled.unionByName(passthrough, allowMissingColumns=True)
    content_lines = F.zip_with(
        "lines",
        F.coalesce("verdicts", "roles"),
        lambda line, role: F.when(role != LineRole.FURNITURE.value, line),
    )
    return all_pages.select(
        "page_id", "url", F.array_join(content_lines, "\n").alias("text")
    )


def lcs_indices(first: Sequence[int], second: Sequence[int]) -> list[int]:
    """Return the indices in ``first`` of a longest common subsequence with ``second``."""
    shared = set(first) & set(second)
    shared_indices = [index for index, line in enumerate(first) if line in shared]
    aligned = _compute_lcs(
        [first[index] for index in shared_indices],
        [line for line in second if line in shared],
    )
    return [shared_indices[index] for index in aligned]


def _detect_boilerplate(page_features: DataFrame, reach: int) -> DataFrame:
    """Return updated line roles (``verdicts``) for each ``row`` where the diff marks more lines as boilerplate.

    Pages are numbered by a range sort on (host, path) and partitioned into short runs, each extended by ``reach`` pages
    on either side. This spreads a large host across many tasks and keeps the choice of reference page independent of
    the partitioning.
    """
    host = F.lower(F.regexp_extract("url", _URL, 1))
    path = F.regexp_extract("url", _URL, 2)
    valid_pages = (
        page_features.withColumns({"host": host, "path": path})
        .filter("host <> '' AND size(hashes) > 0")
        .drop("url")
    )
    numbered = number_rows(
        valid_pages, ["host", "path", "page_id", F.xxhash64("hashes"), "row"], "number"
    )
    run_ids = F.sequence(
        *(F.expr(f"(number + {step}) div {_PAGES_PER_RUN}") for step in (-reach, reach))
    )
    with_runs = numbered.withColumn("run", F.explode(run_ids))
    return map_groups(
        with_runs,
        "run",
        partial(_diff_run, reach),
        "row long, verdicts array<byte>",
        order=["number"],
    )


def _diff_run(reach: int, run: int, batches: Batches) -> Batches:
    pages = [
        page | {"set": set(page["hashes"])}
        for batch in batches
        for page in batch.to_pylist()
    ]
    results = []
    for index, page in enumerate(pages):
        if page["number"] // _PAGES_PER_RUN == run:
            neighbours = (
                pages[max(0, index - reach) : index]
                + pages[index + 1 : index + 1 + reach]
            )
            boilerplate = _find_template_lines(
                page, [other for other in neighbours if other["host"] == page["host"]]
            )
            boilerplate |= _find_trailing_lines(page, boilerplate)
            new_roles = [
                LineRole.FURNITURE if line in boilerplate else role
                for line, role in enumerate(page["roles"])
            ]
            if new_roles != page["roles"]:
                results.append({"row": page["row"], "verdicts": new_roles})
    if results:
        yield pa.RecordBatch.from_pylist(
            results, pa.schema({"row": pa.int64(), "verdicts": pa.list_(pa.int8())})
        )


def _find_template_lines(page: dict, neighbours: list[dict]) -> set[int]:
    """Return the indices of lines shared with the nearest non-duplicate neighbour that uses the same template.

    A matching first or last line indicates a common template. Lines marked up as article text are never returned.
    """

    def distance_key(other: dict) -> tuple:
        same_template = any(
            page["hashes"][end] == other["hashes"][end] for end in (0, -1)
        )
        return (
            not same_template,
            -len(commonprefix([page["path"], other["path"]])),
            abs(page["number"] - other["number"]),
        )

    roles = page["roles"]
    fallback = set()
    max_remaining_size = 0
    content_sizes = {
        line: size
        for line, size in enumerate(page["sizes"])
        if roles[line] != LineRole.FURNITURE
    }
    for other in sorted(
        (other for other in neighbours if not page["set"].isdisjoint(other["set"])),
        key=distance_key,
    ):
        shared = {
            line
            for line in lcs_indices(page["hashes"], other["hashes"])
            if roles[line] != LineRole.ARTICLE
        }
        remaining_size = sum(
            size for line, size in content_sizes.items() if line not in shared
        )
        if remaining_size >= _LEAST_LEFT * sum(content_sizes.values()):
            return shared
        if remaining_size > max_remaining_size and other["path"] != page["path"]:
            fallback = shared
            max_remaining_size = remaining_size
    return fallback


def _find_trailing_lines(page: dict, template_lines: set[int]) -> set[int]:
    """Return the indices of undeclared lines that follow the first template line after the body.

    The body is identified by the style with the most remaining text.
    """
    remaining_lines = [
        line
        for line, role in enumerate(page["roles"])
        if role != LineRole.FURNITURE and line not in template_lines
    ]
    size_by_style = Counter()
    for line in remaining_lines:
        size_by_style[page["styles"][line]] += page["sizes"][line]
    body_end = max(
        remaining_lines,
        key=lambda line: (size_by_style[page["styles"][line]], line),
        default=0,
    )
    footer_start = min(
        (line for line in template_lines if line > body_end), default=len(page["roles"])
    )
    return {
        line
        for line in remaining_lines
        if line > footer_start and page["roles"][line] == LineRole.UNDECLARED
    }


def _compute_lcs(first: list[int], second: list[int]) -> list[int]:
    """Return LCS indices in ``first`` using a bit-parallel DP table, splitting large inputs by Hirschberg's method."""
    if first == second:
        return list(range(len(first)))
    if len(first) > 1 and len(first) * len(second) > _MOST_TABLE_BITS:
        middle = len(first) // 2
        forward = _lcs_prefix_lengths(first[:middle], second)
        backward = _lcs_prefix_lengths(first[middle:][::-1], second[::-1])
        split = int(np.argmax(forward + backward[::-1]))
        return _compute_lcs(first[:middle], second[:split]) + [
            middle + index for index in _compute_lcs(first[middle:], second[split:])
        ]
    rows = list(_lcs_table_rows(first, second))
    aligned = []
    column = len(second)
    for index in reversed(range(len(first))):
        # Backtrack to the last column where this row's LCS length increases; a match there is part of an LCS.
        column = (~rows[index] & ((1 << column) - 1)).bit_length()
        if column and first[index] == second[column - 1]:
            aligned.append(index)
            column -= 1
    return aligned[::-1]


def _lcs_table_rows(first: list[int], second: list[int]):
    """Yield DP table rows as bit vectors, with a zero bit where the LCS length increases (Crochemore et al., 2001)."""
    match_masks: dict[int, tuple[int, int]] = {}
    for column, line in enumerate(second):
        start, bits = match_masks.get(line, (column, 0))
        match_masks[line] = start, bits | 1 << (column - start)
    row = full_mask = (1 << len(second)) - 1
    for line in first:
        start, bits = match_masks.get(line, (0, 0))
        matches = row & bits << start
        row = (row + matches | row - matches) & full_mask
        yield row


def _lcs_prefix_lengths(first: list[int], second: list[int]) -> np.ndarray:
    """Return the LCS length between ``first`` and each prefix of ``second``."""
    for row in _lcs_table_rows(first, second):
        last_row = row
    bits = np.frombuffer(last_row.to_bytes((len(second) + 7) // 8, "little"), np.uint8)
    return lengths_to_offsets(
        1 - np.unpackbits(bits, count=len(second), bitorder="little")
    )
