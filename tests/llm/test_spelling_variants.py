import random

from roadlens.llm.spelling_variants import near_words, spelling_variants


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) < len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[at + 1:] == (b[at + 1:] if len(a) == len(b) else b[at:])


def made_up_words(seed, count, letters="abé", least=1, most=9):
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(least, most))) for _ in range(count)})


def test_near_words_equal_every_pair(spark):
    words = made_up_words(1, 500) + ["x" * 300, "x" * 299, "x" * 150 + "y" + "x" * 149, "y" + "x" * 299, "z" * 90]
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = sorted((r.word, r.near) for r in near_words(table).collect())
    assert got == sorted((a, b) for a in words for b in words if one_edit(a, b))


def by_hand(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


def test_forms_and_roots(make_docs):
    # Misspelled words, made up for the test.
    counts = {"necessary": 250, "neccessary": 20, "necesary": 25, "neccesary": 2, "neccessery": 2, "morning": 3, "mornings": 30,
              "mourning": 30, "élégance": 2, "elégance": 4}
    text = " ".join(word for word, n in counts.items() for _ in range(n))
    docs = make_docs([(1, text.replace("morning ", "MORNING ")), (2, None), (3, ""), (4, "single1seldom,short short")])
    got = spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == by_hand(counts)
    assert {r.word: r.root for r in got.collect()}["neccessery"] == "necessary"


def test_no_words(make_docs):
    assert spelling_variants(make_docs([(1, None), (2, "a b c")])).count() == 0
    assert spelling_variants(make_docs([(1, "letters letters")]).limit(0)).count() == 0
