"""Plain-Python statements of the text and weighting rules, for cross-checking the Spark plans.

Everything here works on small in-memory lists and is written for clarity, not speed.
"""

from __future__ import annotations

import math
import string

import numpy as np

SPLIT_WORDS = ("cannot", "gonna", "gotta", "wanna")


def r3(x: float) -> float:
    return float(np.rint(x * 1000.0) / 1000.0)


def strip_punct(text: str) -> str:
    return "".join(c for c in text if c not in string.punctuation)


def strip_digits(text: str) -> str:
    return "".join(c for c in text if not c.isdigit())


def clean_tokens(text: str | None) -> list[str]:
    cleaned = strip_digits(strip_punct(text or ""))
    cleaned = cleaned.replace("“", " “ ").replace("”", " ” ")
    out: list[str] = []
    for tok in cleaned.split():
        if tok in SPLIT_WORDS:
            out += [tok[:3], tok[3:]]
        else:
            out.append(tok)
    return out


def analyse(text: str | None, stops: set[str]) -> list[str]:
    return [t for t in clean_tokens(text) if t not in stops]


def vectors(idx: dict[tuple[int, str], dict], ids) -> dict[int, dict[str, float]]:
    v: dict[int, dict[str, float]] = {d: {} for d in ids}
    for (d, term), row in idx.items():
        v[d][term] = row["weight"]
    return v


def cosine(a: dict[str, float], b: dict[str, float]) -> float:
    dot = sum(w * b.get(t, 0.0) for t, w in a.items())
    na = math.sqrt(sum(w * w for w in a.values()))
    nb = math.sqrt(sum(w * w for w in b.values()))
    return 0.0 if na == 0 or nb == 0 else dot / (na * nb)


def distance(a: dict[str, float], b: dict[str, float]) -> float:
    terms = set(a) | set(b)
    return math.sqrt(sum((a.get(t, 0.0) - b.get(t, 0.0)) ** 2 for t in terms))


_RAW_WORD = r"\w+(?:(?:['-]|(?<=\d)\.(?=\d))\w+)*"
_CLITIC = ("n't", "'s", "'ve", "'ll")


def raw_tokens(text: str | None) -> list[str]:
    """Words (with inner apostrophes, hyphens and decimal points), clitics
    split off their word, and every other non-whitespace character alone."""
    import re

    out: list[str] = []
    for tok in re.findall(f"{_RAW_WORD}|\\S", text or ""):
        for c in _CLITIC:
            if tok.endswith(c) and len(tok) > len(c):
                out += [tok[: -len(c)], c]
                break
        else:
            out.append(tok)
    return out
