"""Shared passages compared with a search for every run of 50 words, and very long or repetitive texts."""

import random
import time
import tracemalloc

import numpy as np

from mrrlake.llm.repeated_passages import LEAST_WORDS, align, chains, repeated_passages, seeds


def made_up_texts():
    """Texts of invented words that borrow passages, common phrases and repeated lines from each other."""
    chance = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    phrases = [[chance.choice(words) for _ in range(12)] for _ in range(6)]
    texts: list[list[str]] = []
    for _ in range(160):
        text = [chance.choice(words) for _ in range(chance.choice([20, 120, 400]))]
        for _ in range(chance.randrange(3)):
            text += chance.choice(phrases) + [chance.choice(words) for _ in range(chance.randrange(30))]
        if texts and chance.random() < 0.5:
            source = chance.choice(texts)
            start = chance.randrange(max(1, len(source) - 60))
            text += source[start:start + chance.choice([40, 50, 51, 70, 200])]
        texts.append(text + [chance.choice(words) for _ in range(chance.randrange(40))])
    return texts


def test_every_run_of_fifty_shared_words_is_found(spark):
    texts, seen, wanted = made_up_texts(), set(), set()
    for doc_id, text in enumerate(texts):
        runs = {tuple(text[i:i + LEAST_WORDS]) for i in range(len(text) - LEAST_WORDS + 1)}
        if runs & seen:
            wanted.add(doc_id)
        seen |= runs
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = repeated_passages(table).collect()
    assert len(wanted) > 40 and wanted <= {r["doc_id"] for r in found}
    for r in found:
        one, two = texts[r["partner_id"]][r["partner_start"]:r["partner_end"]], texts[r["doc_id"]][r["start"]:r["end"]]
        assert r["partner_id"] < r["doc_id"] and min(len(one), len(two)) >= LEAST_WORDS
        assert len(set(one) & set(two)) >= 0.7 * len(set(two))


def test_repetition_gives_no_seed_twice():
    for period in (1, 2, 7, 16):
        words = np.tile(np.random.default_rng(period).integers(1, 1 << 60, period, dtype="u8"), 5000 // period)
        found, _ = seeds(words)
        assert len(set(found.tolist())) == len(found) > 100


def test_long_texts_are_aligned_between_matches():
    """Two texts of 250,000 words, every hundredth of them changed."""
    a = np.random.default_rng(1).integers(0, 1 << 16, 250_000).astype("u2")
    b = a.copy()
    b[::100] += 1
    matches = [(i, i) for i in range(1, 249_900, 20) if i % 100 not in range(96, 100)]
    tracemalloc.start()
    start = time.monotonic()
    x, u, y, v, share = align(a, b, chains(matches)[0])
    assert time.monotonic() - start < 10 and tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()
    assert u - x == v - y > 249_000 and abs(share - 0.99) < 0.001
