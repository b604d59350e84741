"""Licence scans: phrases by Aho-Corasick, licence expressions by shunting-yard.

A text is read as lower-case words. One automaton finds all notice phrases and
identifier tags in a single pass. The expression after an identifier tag, such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND CC0-1.0``, is put into
postfix order and evaluated: with ``or`` the reader may choose the milder side,
``and`` binds them to the stricter one, and an exception softens its licence.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick

#: Notices every scan reports, by the words they consist of.
NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Further notices and the label each one gives.
MORE_NOTICES = {
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "proprietary and confidential": "proprietary",
}

#: How far each licence restricts reuse, from 0 (free) to 1 (none allowed).
STRICTNESS = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0,
    "mit": 0.1, "bsd": 0.1, "isc": 0.1, "apache": 0.1, "cc-by": 0.2,
    "mpl": 0.4, "lgpl": 0.4, "epl": 0.4,
    "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8,
    "cc-by-nd": 0.9, "cc-by-nc": 0.9, "reserved": 1.0, "proprietary": 1.0,
}
UNKNOWN = 0.5

_TAG_WORDS = "spdx license identifier"
_TAG = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.I)
_PART = re.compile(r"\(|\)|[A-Za-z0-9.+:-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() and b < 128 or b > 127 else 32
               for b in range(256))


@dataclass
class Scan:
    """``places`` are (first word, label) of the standing notices, in text order."""

    n_words: int
    places: list[tuple[int, str]]
    labels: set[str]
    strictness: float


def _label(identifier: str) -> str:
    """The longest known label that begins a licence identifier, else the identifier itself."""
    name = identifier.lower()
    return max((label for label in STRICTNESS if name == label or name.startswith(f"{label}-")),
               key=len, default=name)


def postfix(expression: str) -> list[str]:
    """Shunting-yard: the expression's licences and operators in postfix order.

    Reading stops where the text no longer continues an expression, and
    parentheses left open are closed there.
    """
    out, waiting, operand = [], [], True
    for part in _PART.findall(expression):
        word = part.lower()
        if operand and part == "(":
            waiting.append(part)
        elif operand and part != ")" and word not in _BINDS:
            out.append(part)
            operand = False
        elif not operand and part == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif not operand and word in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand = True
        else:
            break
    if operand:  # an operator without its right side
        while waiting and waiting[-1] == "(":
            waiting.pop()
        waiting = waiting[:-1]
    return out + [part for part in reversed(waiting) if part != "("]


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels of an expression's licences and its strictness; None if it names none."""
    values: list[tuple[set[str], float]] = []
    for part in postfix(expression):
        if part in _BINDS and len(values) > 1:
            (right, strict), (left, base) = values.pop(), values.pop()
            if part == "with":  # the right side names an exception, not a licence
                values.append((left, base / 2))
            else:
                values.append((left | right, (min if part == "or" else max)(base, strict)))
        elif part not in _BINDS:
            label = _label(part)
            values.append(({label}, STRICTNESS.get(label, UNKNOWN)))
    return values[-1] if values else None


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*NOTICES, *MORE_NOTICES, _TAG_WORDS}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: bytes) -> Scan:
    """Everything found in one whole UTF-8 text."""
    words = text.translate(_WORDS).split()
    plain = f" {b' '.join(words).decode('latin-1')} "  # one character for each byte
    places, labels, strict = [], set(), 0.0
    at = number = 0
    for end, phrase in sorted((end - len(phrase) - 1, phrase)
                              for end, phrase in _automaton().iter(plain)):
        number, at = number + plain.count(" ", at, end), end
        if phrase == _TAG_WORDS:
            continue
        if phrase in NOTICES:
            places.append((number, NOTICES[phrase]))
        label = MORE_NOTICES.get(phrase) or NOTICES[phrase]
        labels.add(label)
        strict = max(strict, STRICTNESS[label])
    if f" {_TAG_WORDS} " in plain:
        for match in _TAG.finditer(text.decode("utf-8", "replace")):
            if found := evaluate(match[1]):
                labels |= found[0]
                strict = max(strict, found[1])
    return Scan(len(words), places, labels, strict)
