"""Text cleaning and pattern matching for contacts and long documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions import text
from tillmark.operators import contacts
from tillmark.plans.inputs import TARGET_DOMAINS
from tillmark.runtime import spread
from tillmark.sources.tables import read_table


def clean_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean contacts: extract last names, remove whitespace from emails, mask names and flag pattern matches."""
    return contacts.clean_contacts(
        read_table(spark, folder, "contacts"), TARGET_DOMAINS
    )


def text_match_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned contacts whose email address contains a target domain."""
    return contacts.split_contacts_by_flag(clean_contacts(spark, folder))["in_domains"]


def text_starts_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned contacts whose original name starts with "J" and ends with "e"."""
    return contacts.split_contacts_by_flag(clean_contacts(spark, folder))["j_to_e"]


def text_has_digit(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned contacts whose name contains a digit."""
    return contacts.split_contacts_by_flag(clean_contacts(spark, folder))["has_digit"]


def text_two_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned contacts whose name has at least two words."""
    return contacts.split_contacts_by_flag(clean_contacts(spark, folder))["two_words"]


def text_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each extract, replace and match operator independently to the full text of every document."""
    text_col = F.col("text")
    return spread(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        text.last_word(text_col).alias("last_word"),
        text.strip_whitespace(text_col).alias("stripped_text"),
        text.mask_vowels(text_col).alias("masked_text"),
        text.blank_non_word(text_col).alias("blanked_text"),
        text.has_digit(text_col).alias("has_digit"),
        text.has_two_words(text_col).alias("two_words"),
    )
