"""Review text as column expressions: tokens, stop words and keyword flags.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python worker involved.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's default English stop-word list (StopWordsRemover.loadDefaultStopWords("english")),
# 181 words in the order Spark ships them.  Kept here so the list is available
# to code with no session and is fixed across Spark releases.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)

# The word that makes a review positive.
DEFAULT_KEYWORD = "good"

# A token is a maximal run of ASCII letters, digits and underscore of the lowercased text.
TOKEN_PATTERN = "[a-z0-9_]+"


def tokens(text: Column) -> Column:
    """Lowercase the text and list its word tokens in order, repeats kept.

    Any character other than an ASCII letter, digit or underscore separates
    tokens, so apostrophes, hyphens, accented letters and HTML punctuation all
    split words and ``<br />`` leaves ``br``.  Empty or punctuation-only text
    gives an empty array; NULL gives NULL.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def normalize_words(words: Iterable[str]) -> list[str]:
    """Trim and lowercase a word list, dropping empty entries and repeats."""
    seen: dict[str, None] = {}
    for word in words:
        if word is None:
            continue
        cleaned = word.strip().lower()
        if cleaned:
            seen.setdefault(cleaned, None)
    return list(seen)


def remove_words(token_array: Column, words: Iterable[str]) -> Column:
    """Drop every token equal to one of ``words``, keeping order and repeats.

    Tokens are lowercase already and ``words`` are lowercased here, so the
    comparison ignores case.  A long literal ``IN`` list becomes a hash-set
    lookup in Spark.
    """
    word_list = normalize_words(words)
    if not word_list:
        return token_array
    return F.filter(token_array, lambda w: ~w.isin(word_list))


def remove_stop_words(token_array: Column) -> Column:
    """Remove Spark's default English stop words."""
    return remove_words(token_array, ENGLISH_STOP_WORDS)


def contains_any(token_array: Column, words: Iterable[str]) -> Column:
    """True when some token equals one of ``words``; NULL tokens give NULL."""
    word_list = normalize_words(words)
    if not word_list:
        return F.when(token_array.isNull(), F.lit(None).cast("boolean")).otherwise(F.lit(False))
    return F.exists(token_array, lambda w: w.isin(word_list))


def to_flag(condition: Column) -> Column:
    """1 when the condition is true, 0 when it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def positive_flag(text: Column, keywords: Iterable[str] = (DEFAULT_KEYWORD,),
                  stop_words: Iterable[str] | None = ENGLISH_STOP_WORDS) -> Column:
    """0/1 flag: some token of the text, after stop-word removal, is a keyword."""
    toks = tokens(text)
    if stop_words is not None:
        toks = remove_words(toks, stop_words)
    return to_flag(contains_any(toks, keywords))
