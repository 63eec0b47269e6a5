"""Contact data cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions import text
from tillmark.operators.joins import left_join_scores
from tillmark.quality import TypeFamily, require_columns

FLAGS = ("in_domains", "j_to_e", "has_digit", "two_words")


def clean_contacts(contacts: DataFrame, domains: Sequence[str]) -> DataFrame:
    """Mask ``name``, remove whitespace from ``email``, and add ``last_name`` and the four ``FLAGS``.

    ``in_domains`` is true if the cleaned email contains one of ``domains``. ``last_name`` and ``j_to_e``
    are derived from the raw name. ``two_words`` is evaluated after masking vowels and replacing every
    non-word character with a space.
    """
    require_columns(contacts, {"name": TypeFamily.TEXT, "email": TypeFamily.TEXT})
    name = F.col("name")
    email = text.strip_whitespace(F.col("email"))
    masked_name = text.blank_non_word(text.mask_vowels(name))
    return contacts.withColumns(
        {
            "name": masked_name,
            "email": email,
            "last_name": text.last_word(name),
            "in_domains": text.contains_any(email, domains),
            "j_to_e": text.starts_and_ends_with(name, "J", "e"),
            "has_digit": text.has_digit(name),
            "two_words": text.has_two_words(masked_name),
        }
    )


def split_contacts_by_flag(cleaned_contacts: DataFrame) -> dict[str, DataFrame]:
    """Return a DataFrame of matching contacts for each flag added by ``clean_contacts``."""
    return {flag: cleaned_contacts.filter(F.col(flag)) for flag in FLAGS}


def build_mailing_list(segments: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return every segmented customer with ``has_contact`` and, if matched, ``last_name`` and cleaned ``email``."""
    details = clean_contacts(contacts, domains=()).selectExpr(
        "id AS customer_id", "id", "last_name", "email"
    )
    joined = left_join_scores(segments.select("customer_id", "segment"), details)
    return joined.selectExpr(
        "customer_id", "segment", "id IS NOT NULL AS has_contact", "last_name", "email"
    )
