import random
import re

from roadlens.llm import near_duplicates as module
from roadlens.llm.near_duplicates import near_duplicates


def brute_force(rows, percent):
    """Components over all pairs of full shingle sets."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (doc, _), x in zip(rows, label, strict=True):
        least[x] = min(doc, least.get(x, doc))
    return {doc: (len(s), least[x], least[x] == doc) for (doc, _), s, x in zip(rows, sets, label, strict=True)}


def made_up_rows(seed=3):
    """Texts of random words, each followed by copies with more and more edits."""
    rng = random.Random(seed)
    rows, doc = [], 1000
    for size in [3, 5, 9, 40, 60, 120, 200, 400]:
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for edits in [0, 0, *range(1, 9)]:
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(size)] = f"x{rng.randrange(9999)}"
            rows.append((doc := doc - 3, " ".join(words)))
    return rows + [(5001, None), (5002, ""), (5003, " \n\t"), (5004, "ONE two"), (5005, "one two"), (5006, "one\ttwo ")]


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_components_equal_brute_force(spark, make_docs):
    rows = made_up_rows()
    assert result(near_duplicates(make_docs(rows), 85)) == brute_force(rows, 85)


def test_large_groups_are_split_without_losing_links(spark, make_docs):
    rows = made_up_rows(4)
    assert result(near_duplicates(make_docs(rows), 80, block_bytes=3000)) == brute_force(rows, 80)


def test_no_comparison_holds_a_whole_group_of_unlinked_texts(spark, make_docs, monkeypatch):
    # One template with a third of its words replaced: texts that meet as candidates, though few are linked.
    rng = random.Random(8)
    template = [f"w{i}" for i in range(120)]
    rows = []
    for doc in range(150):
        low = rng.randrange(80)
        rows.append((doc, " ".join([*template[:low], *(f"x{rng.randrange(10**6)}" for _ in range(25)), *template[low + 25:]])))
    rows += [(200 + i, rows[7 * i][1] + " end") for i in range(10)]
    held, confirm = [], module._confirmed_edges

    def recorded(members, percent):
        held.append(members.groupBy("part", "block").count().agg({"count": "max"}).first()[0])
        return confirm(members, percent)

    monkeypatch.setattr(module, "_confirmed_edges", recorded)
    assert result(near_duplicates(make_docs(rows), 85, block_bytes=8000)) == brute_force(rows, 85)
    assert len(held) == 2 and max(held) < 70


def test_empty_repeated_and_nameless_rows(spark, make_docs):
    assert near_duplicates(make_docs([])).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None), (2, "q " * 100_000)]
    got = sorted((tuple(r) for r in near_duplicates(make_docs(rows)).collect()), key=str)
    assert got == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (None, 0, None, True), (2, 1, 2, True)], key=str)
