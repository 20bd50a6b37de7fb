import numpy as np

from roadlens.llm.embedding_duplicates import Graph, near_duplicate_vectors


def brute_force(vectors, least=0.9):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    label = np.arange(len(vectors))
    while True:
        new = np.minimum(label, np.where(linked, label, len(label)).min(axis=1))
        if (new == label).all():
            return linked.sum(axis=1), label
        label = new


def clustered(n, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 10, 32))
    return (centres[rng.integers(0, len(centres), n) ** 2 // len(centres)] + rng.normal(size=(n, 32)) * 0.25).astype(np.float32)


def test_links_equal_brute_force(spark):
    vectors = clustered(1500)
    vectors[10] = vectors[3]
    table = spark.createDataFrame([(i, v.tolist(), 1, 0) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<float>, label int, component_id int")
    got = sorted(near_duplicate_vectors(table).collect())
    links, label = brute_force(vectors.astype(np.float64))
    found = sum(r.n_links for r in got)
    assert all(r.n_links <= n for r, n in zip(got, links, strict=True)) and found >= 0.98 * links.sum()
    assert np.mean([r.component_id == x for r, x in zip(got, label, strict=True)]) > 0.98


def test_large_clusters_widen_the_beam():
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.normal(size=(1, 32)) + rng.normal(size=(700, 32)) * 0.1, rng.normal(size=(1500, 32))])
    vectors = (vectors[rng.permutation(len(vectors))] / np.linalg.norm(vectors, axis=1).mean()).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found = len(Graph(vectors).within(vectors, 0.9, 32)[0])
    assert found >= 0.98 * (vectors @ vectors.T >= 0.9).sum()


def test_links_of_large_clusters_come_in_slices():
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(1, 32)) + rng.normal(size=(3000, 32)) * 0.1).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    sizes = [len(query) for query, _ in Graph(vectors).slices_within(vectors[:1000], 0.9, 32)]
    assert sum(sizes) >= 0.98 * (vectors[:1000] @ vectors.T >= 0.9).sum() and max(sizes) < sum(sizes) / 8


def test_unusable_vectors_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]),
            (7, [1.0, 0.0]), (8, [1.0, 0.0, 0.0]), (9, []), (None, [1.0, 0.0]), (7, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted({tuple(r) for r in near_duplicate_vectors(table).collect()}, key=str)
    assert got == sorted([(1, 3, 1, True), (2, 3, 1, False), (7, 3, 1, False), (None, 0, None, True),
                          *((i, 0, i, True) for i in (3, 4, 5, 6, 8, 9))], key=str)
    assert near_duplicate_vectors(table.limit(0)).count() == 0
