"""Find credentials in text: known forms, and strings whose characters look random.

Three fixed forms are searched first: values assigned to a secret-like name, access key
ids, and long hexadecimal strings. Then every other long unbroken string is a candidate.
Within the candidate, runs of one character class are measured by the Shannon entropy of
a sliding window, kept up to date from character counts as the window moves; a window
above the class's limit marks the candidate, unless it is on the allow-list. Long names
reach the entropy of short random keys, so each alphabet has a second, lower limit that holds
for runs whose letters don't form words; about 1 in 100 random strings stays below it.

Defined cases: a null or empty text has no spans; positions count code points, the end is
exclusive; a candidate inside a span of a fixed form isn't reported again.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256
from math import log2

from pyspark.sql import Column

from starcast.llm.texts import per_text

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
LONG_HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # identifiers that are meant to be public
    r"|sha(?:1|256|384|512)-.*"  # checksums of linked files
    r"|.*(?:0123456789|abcdefghij|ABCDEFGHIJ|(.)\1{7}).*"  # alphabets and fillers
    r"|.*(?:example|changeme|placeholder|your[_-]).*"
)
KINDS = ("assign", "access", "hex", "entropy")
FIELDS = {"n_assign": "long", "n_access": "long", "n_hex": "long", "base_sha256": "string", "spans": "string"}


@dataclass(frozen=True)
class CharacterClass:
    """Runs of these characters are measured over ``window`` characters against ``min_bits``.

    Runs that read like words don't count where ``words`` is false.
    """

    run: re.Pattern
    window: int
    min_bits: float
    words: bool = True


CLASSES = (
    CharacterClass(re.compile(r"[0-9a-f]{20,}|[0-9A-F]{20,}"), 20, 2.85),
    CharacterClass(re.compile(r"[A-Za-z0-9+/]{20,}"), 20, 3.9),
    CharacterClass(re.compile(r"[A-Za-z0-9_-]{24,}"), 24, 4.15),
    CharacterClass(re.compile(r"[A-Z0-9]{20,}"), 20, 3.3, words=False),
    CharacterClass(re.compile(r"[a-z0-9]{20,}"), 20, 3.35, words=False),
    CharacterClass(re.compile(r"[A-Za-z0-9+/]{20,}"), 20, 3.6, words=False),
    CharacterClass(re.compile(r"[A-Za-z0-9_-]{20,}"), 20, 3.6, words=False),
)
# The pairs of letters that make up most of written words, but only a sixth of random ones.
COMMON_PAIRS = frozenset(
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea "
    "ra ce li ch ll be ma si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie "
    "wh ee wi em ad ol rt po we na ul ni ts mo ow pa im mi ai sh ir su id os iv ia am".split()
)


def window_entropy(run: str, window: int) -> float:
    """The largest Shannon entropy, in bits, of any ``window`` consecutive characters of ``run``.

    Each step changes the count of two characters, so it costs the same for any window.
    """
    weight = [0.0] + [n * log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, least = 0.0, float("inf")
    for i, char in enumerate(run):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += weight[n + 1] - weight[n]
        if i >= window:
            n = counts[run[i - window]]
            counts[run[i - window]] = n - 1
            total += weight[n - 1] - weight[n]
        if i >= window - 1:
            least = min(least, total)
    return log2(window) - least / window if len(run) >= window else 0.0


def reads_like_words(run: str) -> bool:
    """Whether at least half of the neighbouring letters are pairs that are common in words."""
    lower = run.lower()
    pairs = [a + b for a, b in zip(lower, lower[1:]) if a.isalpha() and b.isalpha()]
    return 2 * sum(map(COMMON_PAIRS.__contains__, pairs)) >= max(len(pairs), 4)


def looks_random(candidate: str) -> bool:
    """Whether some run of one character class in the candidate is close to random."""
    if candidate.isalpha() or not any(map(str.isdigit, candidate)) or ALLOWED.fullmatch(candidate):
        return False
    return any(
        not run.isdigit() and window_entropy(run, kind.window) >= kind.min_bits and (kind.words or not reads_like_words(run))
        for kind in CLASSES
        for run in kind.run.findall(candidate)
    )


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Spans of the three fixed forms as (start, index of the kind, end), in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
    return sorted(found)


def random_strings(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of random-looking candidates outside the known spans, which are in order."""
    found, k, covered = [], 0, 0
    for match in CANDIDATE.finditer(text):
        while k < len(known) and known[k][0] < match.end():
            covered = max(covered, known[k][2])
            k += 1
        if covered <= match.start() and looks_random(match[0]):
            found.append((match.start(), 3, match.end()))
    return found


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scanned(text: str) -> tuple:
    known = known_forms(text)
    counts = [sum(kind == k for _, kind, _ in known) for k in range(3)]
    return (*counts, sha256(written(known).encode()).hexdigest(), written(sorted(known + random_strings(text, known))))


def find_secrets(text: str | Column) -> Column:
    """A struct with the counts of the fixed forms, their digest, and all spans of each text."""
    return per_text(prepare_scan, FIELDS)(text)


def prepare_scan() -> Callable[[str], tuple]:
    return scanned
