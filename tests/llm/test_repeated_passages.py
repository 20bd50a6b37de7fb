import hashlib
import random

import numpy as np

from roadlens.llm.repeated_passages import remove_repeated_passages, suffix_order


def brute_force(rows):
    """Every 100-byte string, looked up in a table of first places."""
    first, out = {}, set()
    texts = [((-1 if i is None else i), (t or "").encode()) for i, t in rows]
    for doc, data in texts:
        for p in range(len(data) - 99):
            first[data[p:p + 100]] = min(first.get(data[p:p + 100], (doc, p)), (doc, p))
    for (doc, data), (doc_id, _) in zip(texts, rows, strict=True):
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 99):
            if first[data[p:p + 100]] < (doc, p):
                gone[p:p + 100] = True
        spans = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if len(data) else 0
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        out.add((doc_id, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_rows():
    rng = random.Random(11)

    def word():
        return "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9)))

    passages = [" ".join(word() for _ in range(n)) for n in (15, 25, 40, 80, 200)]
    rows = []
    for i in range(60):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            passage = rng.choice(passages)
            low = rng.randrange(len(passage) // 2)
            parts += [" ".join(word() for _ in range(rng.randrange(12))), passage[low:rng.randrange(low, len(passage))]]
        rows.append((1000 - 7 * i, "".join(parts)))
    edited = list(passages[-1])
    for _ in range(6):
        edited[rng.randrange(len(edited))] = "X"
    return rows + [(2000, "".join(edited)), (2001, passages[-1]), (2002, passages[-1])]


def test_removed_bytes_equal_brute_force(spark, make_docs):
    rows = made_up_rows()
    assert {tuple(r) for r in remove_repeated_passages(make_docs(rows)).collect()} == brute_force(rows)


def test_a_passage_in_many_documents_is_split_over_tasks(spark, make_docs):
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(260))
    rows = made_up_rows()[:20]
    for i in range(60):
        around = ["".join(rng.choice("stuvwxyz ") for _ in range(90)) for _ in range(2)]
        rows.append((3000 - i, around[0] + passage[i % 3:] + around[1]))
    assert {tuple(r) for r in remove_repeated_passages(make_docs(rows), edges_at_once=10).collect()} == brute_force(rows)


def test_periodic_empty_and_repeated_rows(spark, make_docs):
    rows = [(1, "a" * 350), (2, "ab" * 200), (3, None), (4, ""), (5, "short"), (6, "a" * 99), (7, "a" * 100), (8, "x" + "ba" * 70),
            (None, "a" * 120), (9, "0123456789" * 30), (9, "0123456789" * 30), (9, "another text " * 12), (10, "🚗" * 60)]
    got = remove_repeated_passages(make_docs(rows)).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == brute_force(rows)
    assert remove_repeated_passages(make_docs([])).count() == 0


def test_suffix_order():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 99, 400).astype(np.uint8)
    starts = rng.permutation(390)[:300]
    ends = np.minimum(starts + rng.integers(1, 40, 300), 400)
    order, common = suffix_order(data, starts, ends)
    texts = [data[s:e].tobytes() for s, e in zip(starts, ends, strict=True)]
    assert [texts[i] for i in order] == sorted(texts)
    for k in range(1, 300):
        a, b = texts[order[k - 1]], texts[order[k]]
        assert common[k] == next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
