"""Made-up texts for the corpus tests."""

import random


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def near_copies(seed: int = 1, groups: int = 12, size: int = 6) -> list[tuple[int, str | None]]:
    """Groups of texts that differ in some words, exact copies, and texts without partners."""
    rng, rows = random.Random(seed), []
    for _ in range(groups):
        base = words(rng, rng.choice([4, 9, 40, 120]))
        for _ in range(size):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                text[rng.randrange(len(text))] = f"x{rng.randrange(1000)}"
            rows.append(" ".join(text))
    rows += [" ".join(words(rng, 60)) for _ in range(20)]
    rows += [None, "", " \n\t ", "one", "ONE", "one two three", "One  two\nthree", "one two three four"]
    rng.shuffle(rows)
    return [(7 * i + 3, text) for i, text in enumerate(rows)]
