"""Made-up corpora for the tests: random words, with copies, near copies, shared passages and odd rows."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def corpus(seed: int = 1, n: int = 120) -> list[tuple]:
    rng = random.Random(seed)

    def word() -> str:
        return "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))

    passage = [word() for _ in range(60)]
    texts: list = []
    for _ in range(n):
        words = [word() for _ in range(rng.choice([0, 1, 2, 5, 19, 20, 21, 60, 300]))]
        kind = rng.random()
        if kind < 0.2 and texts:
            words = (rng.choice(texts) or "").split(" ")
            if kind < 0.1 and len(words) > 3:
                words[rng.randrange(len(words))] = word()
        elif kind < 0.35:
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage[rng.randrange(10) : rng.randrange(40, 60)]
        elif kind < 0.4:
            words = [word()] * 50
        texts.append(rng.choice([" ", " ", "\n", " \t "]).join(words))
    texts += [None, None, "", " \n ", "a", "A", "a b \x1c c", "x " * 30_000]
    ids = list(range(0, 3 * len(texts), 3))
    rng.shuffle(ids)
    return [(i, t, "en", rng.choice(["s0", "s0", "s1", "s2", None]), len(t or "")) for i, t in zip(ids, texts, strict=True)]
