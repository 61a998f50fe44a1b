"""Small made-up documents for the tests, odd ones included, and brute-force helpers."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string"


def sentence(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choice("abcdefgnoü") for _ in range(draw.randrange(2, 9)))
                    for _ in range(words))


def documents(seed: int = 1) -> list[tuple]:
    """Texts with exact and near copies, a shared passage, missing values, ties and a long text."""
    draw = random.Random(seed)
    base, passage = [sentence(draw, 90) for _ in range(12)], sentence(draw, 60)
    texts = base + base[:4] + [base[5].replace(" ", "\t\n "), base[6] + " one more word"]
    texts += [f"{sentence(draw, 20)} {passage} {sentence(draw, 15)}" for _ in range(5)]
    texts += [None, "", " ", "é", "two words", "a" * 3_000, "<|endoftext|>", sentence(draw, 9_000)]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "own column")
            for i, t in enumerate(texts)]
    return rows + [rows[2], rows[2], (None, base[3], None, None, None, None), (None, None, *[None] * 4)]


class Groups:
    """Union by smallest id."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            x = self.parent[x]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = sorted((self.find(a), self.find(b)))
        self.parent[b] = a
