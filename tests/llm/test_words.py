"""Word hashes agree with words."""

import random

from refaudit.llm import words


def test_equal_hashes_mean_equal_words(monkeypatch):
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab é\t\n\v\f\r\x00\x1c") for _ in range(rng.randrange(60))).encode() for _ in range(2000)]
    monkeypatch.setattr(words, "BLOCK", 8)  # longer words are hashed by themselves
    of: dict[int, bytes] = {}
    for text in [None, b"", b" ", b"a" * 8, b"a" * 9 + b" b", b"b " + b"a" * 9, *texts]:
        hashes = words.word_hashes(text).tolist()
        split = (text or b"").split()
        assert len(hashes) == len(split)
        assert all(of.setdefault(h, w) == w for h, w in zip(hashes, split, strict=True))
    assert len(of) == len(set(of.values()))
