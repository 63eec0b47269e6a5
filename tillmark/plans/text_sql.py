"""DuckDB reference queries for ``text``."""

_WORD = r"[\p{L}\p{N}_]"
_NON_WORD = r"[^\p{L}\p{N}_]"
_SPACE = r"[\t-\r\x{85}\p{Z}]"
_DIGIT = r"\p{Nd}"


def _regex_match_sql(column: str, pattern: str) -> str:
    return f"coalesce(regexp_matches({column}, '{pattern}'), false)"


def _last_word_sql(column: str) -> str:
    return rf"nullif(regexp_extract({column}, '({_WORD}+)\n?$', 1), '')"


CLEAN_CONTACTS = f"""
    SELECT id, masked AS name, age, address AS email, {_last_word_sql("original")} AS last_name,
           {_regex_match_sql("address", r"quillbox\.example|fernmail\.example")} AS in_domains,
           {_regex_match_sql("original", r"^J[^\n]*e\n?$")} AS j_to_e,
           {_regex_match_sql("original", _DIGIT)} AS has_digit,
           {_regex_match_sql("masked", f"{_WORD} {_WORD}")} AS two_words
    FROM (
        SELECT id, age, name AS original, regexp_replace(email, '{_SPACE}', '', 'g') AS address,
               regexp_replace(regexp_replace(name, '[aeiou]', 'X', 'g'), '{_NON_WORD}', ' ', 'g') AS masked
        FROM contacts)"""

TEXT_MATCH_DOMAINS = f"SELECT * FROM ({CLEAN_CONTACTS}) WHERE in_domains"

TEXT_STARTS_ENDS = f"SELECT * FROM ({CLEAN_CONTACTS}) WHERE j_to_e"

TEXT_HAS_DIGIT = f"SELECT * FROM ({CLEAN_CONTACTS}) WHERE has_digit"

TEXT_TWO_WORDS = f"SELECT * FROM ({CLEAN_CONTACTS}) WHERE two_words"

TEXT_PATTERNS = f"""
    SELECT doc_id, {_last_word_sql("text")} AS last_word,
           regexp_replace(text, '{_SPACE}', '', 'g') AS stripped_text,
           regexp_replace(text, '[aeiou]', 'X', 'g') AS masked_text,
           regexp_replace(text, '{_NON_WORD}', ' ', 'g') AS blanked_text,
           {_regex_match_sql("text", _DIGIT)} AS has_digit,
           {_regex_match_sql("text", _WORD + _SPACE + _WORD)} AS two_words
    FROM documents"""
