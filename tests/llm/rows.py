"""Small documents made up for the tests, odd ones among them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size int"

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru") for b in ("ta", "ne", "so", "") for c in ("n", "r", "é", "")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(n: int = 120, seed: int = 3) -> list[tuple]:
    """``n`` texts with exact and near copies, a hot source, null and blank texts, a long text,
    repeated rows and columns whose names clash with those that operators use."""
    rng = random.Random(seed)
    base = sentence(rng, 300)
    texts = [sentence(rng, rng.randint(1, 60)) for _ in range(n - 36)]
    texts += [base] * 10 + [base + " " + rng.choice(WORDS) for _ in range(10)]
    texts += [None, None, "", "", " ", "\t\n", "one", "two words", "A B c", "a b C", "½ ▁ 日本語  x", "  lead", "trail  ", "x" * 500,
              sentence(rng, 3000), "a\nb\r\nc"]
    rows = [(i, t, rng.choice(["en", "fr", None]), None if i % 17 == 0 else "hot" if i % 3 else f"s{i % 4}", len(t or ""), "x", 1)
            for i, t in enumerate(texts)]
    return rows + rows[:2]
