"""Small documents that tests build, and plain Python versions of what operators compute."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None, lower: bool = False) -> list[str]:
    if lower:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return WORD.findall(text or "")


def invented(n: int, size: int = 60, vocabulary: int = 400, seed: int = 1) -> list[str]:
    """Invented texts with copies, edited copies and shared passages."""
    rnd = random.Random(seed)
    known = ["".join(rnd.choices("abcdeéßñ", k=rnd.randint(1, 7))) for _ in range(vocabulary)]
    shared = [rnd.choices(known, k=20) for _ in range(4)]
    out: list[str] = []
    for _ in range(n):
        kind = rnd.random()
        if out and kind < 0.2:
            out.append(rnd.choice(out))
            continue
        if out and kind < 0.4:
            own = words(rnd.choice(out))
            for _ in range(rnd.randint(1, 3)):
                if own:
                    own[rnd.randrange(len(own))] = rnd.choice(known)
        else:
            own = rnd.choices(known, k=rnd.randint(0, size))
        if kind > 0.8:
            at = rnd.randint(0, len(own))
            own[at:at] = rnd.choice(shared)
        out.append(rnd.choice([" ", "\n", "\t ", "  "]).join(own))
    return out


def frame(spark, texts: list[str | None], extra: dict | None = None):
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "   \n\t", "one", "   wide spaces", "a b c " * 30, "a b c " * 30,
       "x" * 5000, "\x1c\x1d\x85 separators that are no spaces", " ".join(str(i % 7) for i in range(3000))]
