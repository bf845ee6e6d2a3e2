"""Tokenize free text into lowercase words."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all

_WORD = r"\w+"
_EMPTY_FIRST_TOKEN = r"\A(?=\W++\w|\z)"


def words(text: Column | str) -> Column:
    """Extract runs of a-z, 0-9 and underscore from lowercased text: 'Café x' yields caf and x."""
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def tokens(text: Column | str) -> Column:
    """Split the lowercased text on runs of non-word characters.

    Same as `words`, with a leading empty token if the text is empty or non-word characters
    precede its first word: '.a.' yields '' and 'a', while '...' yields no tokens.
    """
    return regexp_extract_all(lower(text), lit(f"{_WORD}|{_EMPTY_FIRST_TOKEN}"), 0)
