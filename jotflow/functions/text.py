"""Hashtag and whitespace handling for free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
)

# Unicode whitespace plus the separators U+001C to U+001F. The highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
_WORD = r"[\p{L}\p{N}_]"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; plain ``trim`` removes only U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def hashtags(text: Column) -> Column:
    """Extract hashtags in order of appearance, lowercased and without the '#'. A tag may start mid-word."""
    # Join and split to stay in whole-stage codegen, which an array transform does not support.
    joined = array_join(regexp_extract_all(text, lit(f"#({_WORD}+)"), 1), ",")
    return array_remove(split(lower(joined), ","), "")


def without_hashtags(text: Column) -> Column:
    """Remove each hashtag and its preceding whitespace, then strip the result."""
    # Match only from the start of a whitespace run, so long runs take linear time.
    space_run = f"{_SPACE}(?<!{_SPACE}{_SPACE}){_SPACE}*+"
    return strip(regexp_replace(text, f"#{_WORD}+|{space_run}#{_WORD}+", ""))


def extract_words(text: Column) -> Column:
    """Tokenize text into lowercase words, keeping duplicates."""
    return regexp_extract_all(lower(text), lit(rf"{_WORD}[\p{{L}}\p{{N}}\p{{M}}_]*"), 0)
