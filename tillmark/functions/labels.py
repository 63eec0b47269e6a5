"""RFM score codes, segment labels and value tier labels."""

import re
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark.functions.columns import nested_literal

Rules = Sequence[tuple[str, str]]

SCORE_LEVELS = 5

# The ten standard RFM segments, as regex patterns over the recency and frequency scores.
SEGMENT_RULES: Rules = (
    ("[1-2][1-2]", "hibernating"),
    ("[1-2][3-4]", "at_risk"),
    ("[1-2]5", "cant_loose"),
    ("3[1-2]", "about_to_sleep"),
    ("33", "need_attention"),
    ("[3-4][4-5]", "loyal_customers"),
    ("41", "promising"),
    ("51", "new_customers"),
    ("[4-5][2-3]", "potential_loyalists"),
    ("5[4-5]", "champions"),
)

# The value tiers, from the lowest quartile to the highest.
TIERS = ("D", "C", "B", "A")


def all_codes(digits: int) -> list[str]:
    """Return all score codes with the given number of digits, in ascending order."""
    return [
        "".join(map(str, scores))
        for scores in product(range(1, SCORE_LEVELS + 1), repeat=digits)
    ]


def score_code(*score_cols: str) -> Column:
    """Concatenate the score columns into a code, returning null if any score is null."""
    return F.concat(*(F.col(name).cast("string") for name in score_cols))


def segment_label(
    code: Column, rules: Rules = SEGMENT_RULES, digits: int = 2
) -> Column:
    """Return the label of the first rule that matches anywhere in the code, falling back to the code itself.

    There are few possible codes, so matches are precomputed on the driver and each row only needs a map lookup.
    """
    labels_by_code = {
        candidate: next(
            (label for pattern, label in rules if re.search(pattern, candidate)),
            candidate,
        )
        for candidate in all_codes(digits)
    }
    return F.try_element_at(nested_literal(labels_by_code, "map<string,string>"), code)


def tier_label(bin_no: Column, tiers: Sequence[str] = TIERS) -> Column:
    """Return the tier label for a 1-based bin number."""
    return F.element_at(nested_literal(list(tiers), "array<string>"), bin_no)
