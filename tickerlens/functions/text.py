"""Ticker extraction from titles, as Column expressions.

A title becomes candidate tokens in three steps, all evaluated by Java regular
expressions inside Spark's generated code:

1. Removal: every whole occurrence of a removal word (upper-case, case-sensitive,
   not touching a letter, digit or underscore) is deleted with the whitespace that
   follows it.  Deleting first can make new neighbours: ``F AND X`` becomes ``F X``.
2. A capital directly followed by an ASCII lower-case letter stops counting as a
   capital, so ``GMEs`` gives ``GM`` and ``Is`` gives nothing.
3. Runs of two or more ASCII capitals, neighbours adjacent or one whitespace
   character apart (non-breaking space included), are split on that whitespace.
   Every occurrence is a token, so ``GME GME`` yields two.

The removal list can hold hundreds of words.  A plain alternation would try each
word at every position of every title, so the pattern is built as a prefix tree
(``A(?:LL|ND)|B(?:E|UY)``): one character test picks the branch.  Within a branch
longer words are tried first, so ``DON'T`` wins over ``DON``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that make a neighbouring removal word not "whole": Unicode letters,
#: digits and other numerals, and the underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"

#: A capital that is followed by an ASCII lower-case letter.
CAPITAL_BEFORE_LOWER = r"[A-Z](?=[a-z])"

#: Two or more capitals, neighbours adjacent or one whitespace character apart.
CAPITAL_RUN = r"(?U)[A-Z](?:\s?[A-Z])+"

#: Any single whitespace character, Unicode-aware (non-breaking space included).
WHITESPACE = r"(?U)\s"

#: Characters trimmed from removal-word lines.
WORD_LINE_BLANKS = " \t"


def _escape(word: str) -> str:
    return "".join(c if c.isalnum() or c == "_" else "\\" + c for c in word)


def _trie_pattern(words: list[str]) -> str:
    """Regex alternation of ``words`` shaped as a prefix tree, longest match first."""
    tree: dict = {}
    for word in words:
        node = tree
        for ch in word:
            node = node.setdefault(ch, {})
        node[""] = {}

    def render(node: dict) -> str:
        branches = [_escape(ch) + render(child)
                    for ch, child in sorted(node.items()) if ch != ""]
        if not branches:
            return ""
        body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
        if "" in node:
            # A word ends here; the greedy optional tries the longer words first.
            return "(?:" + body + ")?"
        return body

    return render(tree)


def removal_pattern(words: Iterable[str]) -> str | None:
    """Java regex deleting whole removal words plus the whitespace after them.

    ``words`` must already be normalised (trimmed, upper-cased, no blanks).  Returns
    ``None`` for an empty list, which removes nothing.
    """
    unique = sorted({w for w in words if w})
    if not unique:
        return None
    return (f"(?U)(?<!{WORD_CHAR})(?:{_trie_pattern(unique)})(?!{WORD_CHAR})\\s*")


def strip_removal_words(title: Column, pattern: str | None) -> Column:
    """Delete removal words (see :func:`removal_pattern`) from a title."""
    if pattern is None:
        return title
    return F.regexp_replace(title, F.lit(pattern), F.lit(""))


def capital_runs(text: Column) -> Column:
    """Array of maximal capital runs in already-stripped text."""
    masked = F.regexp_replace(text, F.lit(CAPITAL_BEFORE_LOWER), F.lit("#"))
    return F.regexp_extract_all(masked, F.lit(CAPITAL_RUN), F.lit(0))


def candidate_tokens(title: Column, pattern: str | None) -> Column:
    """Array of candidate ticker tokens of a title, every occurrence kept."""
    runs = capital_runs(strip_removal_words(title, pattern))
    return F.flatten(F.transform(runs, lambda run: F.split(run, WHITESPACE)))


def normalize_word(value: Column) -> Column:
    """A removal-word line trimmed of spaces and tabs and upper-cased."""
    return F.upper(F.btrim(value, F.lit(WORD_LINE_BLANKS)))


def title_form(title: Column) -> Column:
    """A title with outer whitespace removed, inner runs made one space, lower-cased."""
    collapsed = F.regexp_replace(title, F.lit(r"(?U)\s+"), F.lit(" "))
    return F.lower(F.regexp_replace(collapsed, F.lit(r"^ | $"), F.lit("")))


def ticker_of_page_key(page_key: Column) -> Column:
    """A landed page's ticker: its key up to the first underscore."""
    return F.substring_index(page_key, "_", 1)
