"""Text expressions: lines of a file's content, words, letters and the split-compatible token count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters, digits and underscore; every other
# character (accented letters included) separates words.
WORD_PATTERN = "[A-Za-z0-9_]+"
NON_WORD_PATTERN = "[^A-Za-z0-9_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Array of the words of ``text``, in order, case kept."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("bigint")


def letter_count(text: Column | str) -> Column:
    """Characters that belong to words: letters, digits and underscore."""
    return F.length(F.regexp_replace(_col(text), NON_WORD_PATTERN, "")).cast("bigint")


def content_lines(content: Column | str) -> Column:
    """Split a file's content into its lines.

    Lines end at line feeds; one carriage return ending a piece is dropped; a
    final line break starts no further line; empty content has no lines.
    """
    c = _col(content)
    pieces = F.split(F.regexp_replace(c, "\n\\z", ""), "\n", -1)
    stripped = F.transform(pieces, lambda p: F.regexp_replace(p, "\r\\z", ""))
    return F.when(c == "", F.array().cast("array<string>")).otherwise(stripped)


def split_token_count(line: Column | str) -> Column:
    """Token count of a line cut at runs of non-word characters, as Java's String.split does.

    A leading empty piece is kept, trailing empty pieces are dropped, an empty
    line is one token and a line with no word character has none.
    """
    c = _col(line)
    trimmed = F.regexp_replace(c, NON_WORD_PATTERN + "+\\z", "")
    pieces = F.split(trimmed, NON_WORD_PATTERN + "+", -1)
    return (F.when(c == "", F.lit(1))
            .when(~c.rlike("[A-Za-z0-9_]"), F.lit(0))
            .otherwise(F.size(pieces))).cast("bigint")


def space_words(line: Column | str) -> Column:
    """The line split at single spaces with empty pieces dropped; case and punctuation kept."""
    return F.filter(F.split(_col(line), " ", -1), lambda w: w != "")


def hashtags(text: Column | str) -> Column:
    """Lower-cased hashtags: '#' followed by a run of ASCII word characters, without the '#'.

    Tags are lower-cased after extraction, so only ASCII letters change.
    """
    return F.transform(
        F.regexp_extract_all(_col(text), F.lit("#([A-Za-z0-9_]+)"), 1),
        lambda t: F.lower(t))
