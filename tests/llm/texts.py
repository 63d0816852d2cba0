"""Invented prose for the tests."""

import random

WORDS = [a + b + c for a in "btkmnrs" for b in "aeiou" for c in ("n", "ld", "sh", "")]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)
