"""Line-first quality rules: clean a document line by line, then judge what is left.

Every line is tested on its punctuation, on navigation marks and on the share of its words
that are boilerplate phrases, so a paragraph that mentions one stays. Lines that fail are removed; a document that loses too much of its text this
way is rejected, and so is one that is too short or mostly repeats itself.

Defined cases: a null or empty text has no words and is rejected; blank lines are
neither tested nor counted; repeated rows get equal verdicts; other columns of the
input are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.texts import WHITE_SPACE, per_text, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
SEPARATORS = frozenset([b"|", b">", b"<", b"\xc2\xbb", b"\xc2\xab", b"\xe2\x80\xba", b"\xe2\x80\xa2", b"\xc2\xb7"])
BOILERPLATE = (
    b"all rights reserved", b"terms of use", b"terms of service", b"privacy policy", b"cookie policy",
    b"accept cookies", b"accept all cookies", b"enable javascript", b"skip to content", b"skip to main content",
    b"sign up for our newsletter", b"click here to", b"lorem ipsum", b"share this page", b"share this article",
    b"share this post", b"back to top",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are fractions of 1."""

    min_words: int = 20
    window_words: int = 8
    max_repeated_percent: int = 30
    max_symbol_share: float = 0.1  # of a line's characters outside white space
    max_exclaimed_share: float = 0.5  # of a line's words that end in ! or ?
    max_stutter_share: float = 0.5  # of a line's words that repeat the word before
    max_separator_share: float = 0.2  # of a line's words that are menu separators
    min_boilerplate_share: float = 0.2  # of a line's words that belong to boilerplate phrases
    min_marked_words: int = 4  # shorter lines can't fail by shares of words
    max_removed_share: float = 0.5  # of a document's characters outside white space


FIELDS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "clean_text": "string",
}


# Phrases that neither start nor end inside a word; longer ones are tried first.
WHOLE_PHRASE = re.compile(
    rb"(?<![a-z0-9\x80-\xff])(?:" + b"|".join(map(re.escape, sorted(BOILERPLATE, key=len, reverse=True))) + rb")(?![a-z0-9\x80-\xff])"
)


def has_phrase(text: bytes) -> bool:
    lower = text.lower()
    return any(phrase in lower for phrase in BOILERPLATE)


def is_boilerplate(line: bytes, n_words: int, rules: LineRules) -> bool:
    """Whether boilerplate phrases, as whole words, make up enough of a line's words."""
    inside = sum(len(phrase.split()) for phrase in WHOLE_PHRASE.findall(line.lower()))
    return inside > 0 and inside >= rules.min_boilerplate_share * n_words


def marks_fail(words: list[bytes], rules: LineRules) -> bool:
    """Whether a line breaks the punctuation or the navigation rule."""
    n = len(words)
    if n < rules.min_marked_words:
        return False
    joined = b" ".join(words) + b" "
    return (
        len(joined) - len(joined.translate(None, SYMBOLS)) > rules.max_symbol_share * (len(joined) - n)
        or joined.count(b"! ") + joined.count(b"? ") > rules.max_exclaimed_share * n
        or sum(map(eq, words, words[1:])) > rules.max_stutter_share * n
        or sum(map(SEPARATORS.__contains__, words)) > rules.max_separator_share * n
    )


def repeated_words(hashes: np.ndarray, size: int) -> int:
    """Number of words inside windows of ``size`` words that occur more than once."""
    windows = window_hashes(hashes, size)
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(windows, again))
    return int(np.minimum(np.diff(starts, append=starts[-1] + size), size).sum())


def judge(rules: LineRules) -> Callable[[], Callable[[str], tuple]]:
    def prepare() -> Callable[[str], tuple]:
        def judged(text: str) -> tuple:
            raw = text.encode()
            words = raw.split()
            stripped = raw.translate(None, WHITE_SPACE)
            word_chars = len(text) - len(raw) + len(stripped)
            n_symbols = len(stripped) - len(stripped.translate(None, SYMBOLS))
            seen, n_dup_lines, clean, removed = set(), 0, [], 0
            boilerplate = has_phrase(raw)
            for line in raw.split(b"\n"):
                own = line.split()
                if own:
                    again = line in seen
                    n_dup_lines += again
                    seen.add(line)
                    if again or marks_fail(own, rules) or boilerplate and is_boilerplate(line, len(own), rules):
                        removed += sum(map(len, own))
                        continue
                clean.append(line)
            n_repeat = repeated_words(word_hashes(raw), rules.window_words)
            failed = len(words) < rules.min_words or 100 * n_repeat > rules.max_repeated_percent * len(words)
            kept = not failed and removed <= rules.max_removed_share * len(stripped)
            return (
                len(words), word_chars, n_symbols, n_dup_lines, n_repeat, failed, kept,
                b"\n".join(clean).decode() if removed else text,
            )

        return judged

    return prepare


def judge_lines(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a struct ``into``: word and line counts, the verdict and the cleaned text."""
    return docs.withColumn(into, per_text(judge(rules), FIELDS)(F.col(text)))


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents worth keeping, without the lines that failed; ``n_chars`` follows the text."""
    judged = judge_lines(docs, rules, into="__quality").where("__quality.kept")
    out = judged.withColumn("text", F.col("__quality.clean_text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
