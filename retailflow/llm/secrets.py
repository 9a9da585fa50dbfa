"""Find and mask credentials in texts.

An Aho-Corasick automaton reads each text once and reports where a keyword
stands.  A kind's regular expression is then tried at exactly those places,
never over the whole text.  Kinds whose tokens end in a checksum are accepted
only if it is right.

=========  ==========================================================  =======================
kind       form                                                        accepted if
=========  ==========================================================  =======================
assign     ``password``, ``token`` … with ``=`` or ``:`` and a value   value of 6+ characters
access     ``AKIA`` and capitals or digits                             20+ characters
hex        lowercase hexadecimal digits                                24+ characters
github     ``ghp_``, ``gho_``, ``ghu_``, ``ghs_``, ``ghr_`` + 36       CRC-32 in the last 6
npm        ``npm_`` + 36                                               CRC-32 in the last 6
=========  ==========================================================  =======================
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from itertools import product

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.llm.spans import SPANS

KINDS = ("assign", "access", "hex", "github", "npm")
MASK = "[SECRET]"

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def token_checksum(body: str) -> str:
    """CRC-32 of a token's random part, as six base-62 digits."""
    left, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        left, digit = divmod(left, 62)
        digits = BASE62[digit] + digits
    return digits


#: Kind, its expression, and what a match must fulfil.
RULES = {
    "assign": (ASSIGN, lambda m: len(m[1]) >= 6),
    "access": (ACCESS, lambda m: len(m[0]) >= 20),
    "hex": (HEX, lambda m: len(m[0]) >= 24),
    "github": (CHECKED, lambda m: m[2] == token_checksum(m[1])),
    "npm": (CHECKED, lambda m: m[2] == token_checksum(m[1])),
}
KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "api_key", "apikey"), "assign"),
    "akia": "access",
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), "github"),
    "npm_": "npm",
}


@lru_cache(maxsize=1)
def keyword_automaton():
    """Reports (length, kind) at the last character of a keyword.

    Hexadecimal strings have no keyword, so every group of four such digits is
    one: the first group of a run starts where the run starts.
    """
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for digits in product("0123456789abcdef", repeat=4):
        automaton.add_word("".join(digits), (4, "hex"))
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """The secrets of a text as (kind, start, end), leftmost and non-overlapping per kind.

    Kinds are independent and may overlap each other.  Null and empty texts have none.
    """
    if not text:
        return []
    lowered = text.encode().lower().decode()  # only A-Z, so positions stay
    tried, found = dict.fromkeys(KINDS, 0), []
    for last, (length, kind) in keyword_automaton().iter(lowered):
        start = last + 1 - length
        if start < tried[kind]:
            continue
        pattern, holds = RULES[kind]
        if match := pattern.match(text, start):
            tried[kind] = match.end()
            if holds(match):
                found.append((kind, start, match.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def mask_secrets(text: str | None) -> str | None:
    """The text with each secret, or run of overlapping secrets, replaced by a marker."""
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


@F.pandas_udf(SPANS)
def _secrets(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text)])


@F.pandas_udf(T.StringType())
def _masked(texts: pd.Series) -> pd.Series:
    return texts.map(mask_secrets)


def secret_spans(text: Column) -> Column:
    """Every secret of a text column, see :func:`find_secrets`; an empty array for null."""
    return _secrets(text)


def without_secrets(text: Column) -> Column:
    """The text column with its secrets masked; null stays null."""
    return _masked(text)
