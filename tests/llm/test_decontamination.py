import random

import pytest

from roadlens.llm import decontamination as dc

WORDS = ["the", "of", "and", "a", "to", "in", "is", "was"]


def plain_score(item, text):
    """Smith-Waterman over whole texts, cell by cell."""
    above, best = [0] * (len(text) + 1), 0
    for word in item:
        here = [0]
        for j, other in enumerate(text):
            here.append(max(0, above[j] + (2 if word == other else -1), above[j + 1] - 1, here[j] - 1))
        above, best = here, max(best, *here)
    return best / (2 * len(item))


def test_edited_copies_are_found_with_their_full_score(spark, make_docs):
    rng = random.Random(7)
    def prose(n):
        return [rng.choice(WORDS) if rng.random() < 0.5 else f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [prose(n) for n in (3, 8, 15, 30, 60)]
    docs = []
    for i, item in enumerate(items):
        for edits in range(6):
            copy = list(item)
            for _ in range(edits * len(item) // 12):
                place = rng.randrange(len(copy))
                copy[place:place + 1] = rng.choice([[], ["new"], [copy[place], "more"]])
            docs.append((i * 10 + edits, prose(50) + copy + prose(50)))
    docs += [(100 + i, prose(200)) for i in range(20)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in
           dc.find_leaks(make_docs([(i, " ".join(t).upper()) for i, t in docs]), benchmark).collect()}
    expected = {(d, i): s for d, text in docs for i, item in enumerate(items) if (s := plain_score(item, text)) >= 0.5
                and (i > 0 or s == 1)}  # two words of the shortest item are no seed
    assert got.keys() == expected.keys() and len(got) > 20
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_odd_rows_and_several_passes(spark, make_docs, monkeypatch):
    benchmark = spark.createDataFrame([(1, "one two three four"), (2, None), (3, ""), (4, "five six"), (5, "x y z"), (6, "X y z")],
                                      "item_id long, text string")
    docs = make_docs([(1, "zero one two three four"), (1, "zero one two three four"), (2, None), (3, ""), (None, "x y z"),
                      (4, "a b " * 100_000 + "x y z"), (5, "x y"), (6, "z five six")])
    expected = sorted([(1, 1, 5), (1, 1, 5), (None, 5, 3), (None, 6, 3), (4, 5, 200_003), (4, 6, 200_003)], key=str)
    for per_pass in (50_000, 2):
        monkeypatch.setattr(dc, "ITEMS_PER_PASS", per_pass)
        assert sorted(((r.doc_id, r.item_id, r.end_word) for r in dc.find_leaks(docs, benchmark).collect()), key=str) == expected
    assert dc.find_leaks(make_docs([]), benchmark).count() == 0
    assert dc.find_leaks(docs, benchmark.limit(0)).count() == 0
