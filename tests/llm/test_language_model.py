import math
import re
from collections import Counter

import numpy as np
import pytest

from roadlens.llm import language_model
from roadlens.llm.hashing import mix, unmix, words
from roadlens.llm.language_model import discounts, learn, score


def tokens_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def counts_of_counts(counts):
    return [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]


class PlainModel:
    """The same model with dictionaries."""

    def __init__(self, texts):
        self.n, self.pairs = Counter(), Counter()
        for tokens in map(tokens_of, texts):
            self.n.update(tokens)
            self.pairs.update(zip([None, *tokens], tokens, strict=False))
        self.before = Counter(second for _, second in self.pairs)
        self.off, self.word_off = discounts(*counts_of_counts(self.pairs)), discounts(*counts_of_counts(self.before))

    def word(self, w):
        unseen = sum(self.word_off[min(c, 3)] for c in self.before.values()) / len(self.pairs)
        return (self.before[w] - self.word_off[min(self.before[w], 3)]) / len(self.pairs) + unseen / (len(self.n) + 1)

    def after(self, first, second):
        if first not in self.n:
            return self.word(second)
        left_over = sum(self.off[min(c, 3)] for (a, _), c in self.pairs.items() if a == first)
        c = self.pairs[first, second]
        return (c - self.off[min(c, 3)] + left_over * self.word(second)) / self.n[first]

    def scores(self, text):
        tokens = tokens_of(text)
        total = sum(self.n.values()) + len(self.n) + 1
        return (len(tokens), sum(w in self.n for w in tokens), sum(math.log10((self.n[w] + 1) / total) for w in tokens),
                sum(math.log10(self.after(a, b)) for a, b in zip([None, *tokens], tokens, strict=False)))


def made_up_texts():
    rng = np.random.default_rng(5)
    vocabulary = [f"w{k}" for k in range(60)] + ["ÄÖ", "long" * 200, "Word", "word"]
    common = 1 / np.arange(1, len(vocabulary) + 1)
    texts = [" ".join(rng.choice(vocabulary, n, p=common / common.sum())) for n in rng.integers(0, 60, 80)]
    return [*texts, texts[3], texts[3], None, "", " \t\n", "x\x0by  z "]


@pytest.mark.parametrize("slot_bytes", [1 << 25, 2000])
def test_scores_equal_a_plain_model(make_docs, monkeypatch, slot_bytes):
    monkeypatch.setattr(language_model, "SLOT_BYTES", slot_bytes)
    texts = made_up_texts()
    plain = PlainModel(texts)
    model = learn(make_docs(list(enumerate(texts))).repartition(3))
    asked = [*texts, "never seen w1 w2 words", "w1 W1 w1"]
    got = {r.doc_id: r for r in score(make_docs(list(enumerate(asked))).repartition(2), model).collect()}
    assert len(got) == len(asked) and {r.train_tokens for r in got.values()} == {sum(plain.n.values())}
    for i, text in enumerate(asked):
        n, known, alone, chance = plain.scores(text)
        assert (got[i].n_tokens, got[i].n_known) == (n, known)
        assert got[i].base_score == pytest.approx(alone, abs=1e-9) and got[i].score == pytest.approx(chance, abs=1e-9)
        assert got[i].perplexity == pytest.approx(10 ** (-chance / n))
    for first in (None, "w0", "word", "unknown"):
        assert sum(plain.after(first, w) for w in [*plain.n, "unknown"]) == pytest.approx(1)


def test_empty_tables_and_long_texts(make_docs):
    docs = make_docs([(1, "a b"), (2, None)])
    nothing = learn(docs.limit(0))
    assert [(r.score, r.n_known, r.perplexity) for r in score(docs, nothing).collect()] == [(0.0, 0, 1.0)] * 2
    assert score(docs.limit(0), learn(docs)).count() == 0
    long = make_docs([(1, "one two three " * 1_000_000), (2, "x" * 5_000_000)])
    first, second = score(long, learn(long)).orderBy("doc_id").collect()
    assert first.n_tokens == 3_000_001 and first.perplexity < 1.01 and second.n_known == 2


def test_word_hashes():
    values = np.random.default_rng(1).integers(0, 2**64, 1000, np.uint64)
    assert (unmix(mix(values)) == values).all()
    pattern = [bin(k).count("1") % 2 for k in range(2048)]  # a pattern on which polynomial hashes coincide
    texts = ["".join("ab"[b ^ flip] for b in pattern) for flip in (0, 1)] + ["abcdefgh", "abcdefghi", "abcdefg", "ABCDEFG", "a" * 256, "a" * 257]
    data = np.frombuffer(" ".join(texts).encode(), np.uint8)
    hashes = words(data, np.array([0, len(data)]))[2]
    assert len(hashes) == 8 and len(set(hashes.tolist())) == 7 and hashes[4] == hashes[5]
