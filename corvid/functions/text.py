"""Tokenizer and text-normalization column expressions.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation and behave the same in batch and streaming plans.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate title words, besides whitespace.
TITLE_DELIMITERS = "_,;.:!?\"'()[]{}-/&*@#"

# Characters that separate stream words, besides whitespace and the digits 0-9.
# Hyphen and vertical bar are deliberately not separators.
STREAM_DELIMITERS = "~`!@#$%^&*()+=_:;'\",.<>?/\\[]{}"

# Characters at which a normalized email body is cut into pieces, besides
# space, newline and carriage return.
EMAIL_DELIMITERS = "@$/#.-:&*+=[]?!(){},'\">_<;%"


def char_class(chars: str, extra: str = "") -> str:
    """A regex character class matching any of ``chars`` (each escaped) plus ``extra``."""
    return "[" + extra + "".join(re.escape(c) if c not in "'\"" else c for c in chars) + "]"


TITLE_SPLIT_PATTERN = char_class(TITLE_DELIMITERS, r"\s") + "+"
STREAM_SPLIT_PATTERN = char_class(STREAM_DELIMITERS, r"\s0-9") + "+"
EMAIL_SPLIT_PATTERN = char_class(EMAIL_DELIMITERS, r" \n\r")


def non_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != F.lit(""))


def title_tokens(value: Column) -> Column:
    """Lower-cased title tokens: maximal runs of non-delimiter characters.

    A null line gives an empty array, so it contributes no tokens.
    """
    parts = F.split(F.lower(value), TITLE_SPLIT_PATTERN, -1)
    return F.coalesce(non_empty(parts), F.array().cast("array<string>"))


def stream_words(value: Column) -> Column:
    """Words of a streamed sentence, case kept; hyphen and ``|`` stay inside words."""
    parts = F.split(value, STREAM_SPLIT_PATTERN, -1)
    return F.coalesce(non_empty(parts), F.array().cast("array<string>"))


def normalize_email(body: Column) -> Column:
    """Email body to normalized tokens, replacements applied in order.

    Lower-case; HTML tags to a space; digit runs to ``number``; http(s) URLs to
    ``httpaddr``; whitespace-free runs holding ``@`` to ``emailaddr``; ``$`` runs to
    ``dollar``.  Then cut at the delimiters, delete every character outside
    ASCII letters and digits, and drop empty pieces.  Nothing is padded, so
    ``$100`` becomes ``dollarnumber``.
    """
    text = F.lower(body)
    text = F.regexp_replace(text, r"<[^<>]+>", " ")
    text = F.regexp_replace(text, r"[0-9]+", "number")
    text = F.regexp_replace(text, r"(http|https)://[^\s]*", "httpaddr")
    text = F.regexp_replace(text, r"[^\s]*@[^\s]*", "emailaddr")
    text = F.regexp_replace(text, r"[$]+", "dollar")
    pieces = F.split(text, EMAIL_SPLIT_PATTERN, -1)
    cleaned = F.transform(pieces, lambda p: F.regexp_replace(p, r"[^a-zA-Z0-9]", ""))
    return F.coalesce(non_empty(cleaned), F.array().cast("array<string>"))
