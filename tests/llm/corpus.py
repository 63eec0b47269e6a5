"""Small test corpora and pure Python reference implementations of the operators. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillmark.llm.tokens import resolve_tokenizer_path
from tillmark.sources.tables import create_literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "École ÉCOLE école",
    "no break wide\x1cseparator",
    "nul\x00byte and 🙂 emoji",
    "it's <|endoftext|> Mr.Smith's 1,000.5!!",
    "x" * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size repeat row kept digest version score text_sha256 component_id start length queue weight sender pool "
    "_block _salt _taken _bloom_word _bloom_bits _rows"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def folded(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def prose(rng: random.Random, num_words: int, vocabulary: int = 3_000) -> str:
    """Generate synthetic text in which words earlier in the vocabulary are more frequent."""
    return " ".join(
        invented_word(int(vocabulary ** rng.random())) for _ in range(num_words)
    )


def invented_word(number: int) -> str:
    """Map a number to a unique pronounceable word."""
    return "".join(
        "ba de fi go hu ka le mi no pu".split()[int(digit)] for digit in str(number)
    )


def documents(spark: SparkSession, rows: Iterable, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from texts (assigned ids 0, 1, ...) or ``(id, text[, source])`` tuples."""
    tuples = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    padded = [(*row, "web")[:3] for row in tuples]
    return create_literal_table(
        spark, padded, "doc_id long, text string, source string"
    ).coalesce(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def token_ids(
    texts: Iterable[str | None], tokenizer_name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    """Tokenize each text in full and append the end-of-text token id, 1."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
