"""Odd texts made up for the tests: white space of all kinds, scripts, special strings, long runs."""

import random

PARTS = [" ", "  ", "\n", "\n\n", " \n ", "\t", "\r\n", " ", "　", "\x85", "\x1c", "▁", "a", "The", "don't", "we'll", "x1", "42",
         "é", "é", "ß", "日本語", "مرحبا", "👩‍👩‍👧", "<|endoftext|>", "</s>", "<s>", "[INST]", "...", "#$%", "\x00", "_", "ing", "1,000"]


def odd_texts(n=300, seed=11):
    rng = random.Random(seed)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(1, 60))) for _ in range(n)]
    return [None, "", " ", "\n", "   ", "x" * 5000, " ".join(rng.choices(PARTS, k=20000)), *texts]
