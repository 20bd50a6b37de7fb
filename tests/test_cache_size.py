from collections import Counter, OrderedDict

import numpy as np
import pytest
from frames import tables_dir

from roadlens.operators.cache_size import larger_before, lru_hit_curve
from roadlens.plans import jobs


def plain_hits(keys, size):
    cache, hits = OrderedDict(), 0
    for key in keys:
        hits += key in cache
        cache[key] = True
        cache.move_to_end(key)
        if len(cache) > size:
            cache.popitem(last=False)
    return hits


def plain_curve(runs):
    rows = set()
    for run, keys in runs.items():
        before = 0
        for size in range(1, len(set(keys)) + 1):
            hits = plain_hits(keys, size)
            if hits > before:
                rows.add((run, size, hits, 100.0 * hits / len(keys)))
            before = hits
    return rows


def test_larger_before():
    values = np.random.default_rng(3).permutation(333)
    assert larger_before(values).tolist() == [int((values[:i] > v).sum()) for i, v in enumerate(values)]
    assert larger_before(values[:0]).tolist() == [] and larger_before(values[:1]).tolist() == [0]


@pytest.mark.parametrize("block", [7, 64, 1 << 18])
def test_curve_equals_a_plain_cache(spark, block):
    rng = np.random.default_rng(8)
    runs = {"skewed": rng.zipf(1.3, 400) % 60, "even": rng.integers(0, 40, 300), "in turns": np.arange(200) % 25,
            "no repeats": np.arange(30), "one key": np.zeros(50, int)}
    runs = {run: [f"k{k}" for k in keys] for run, keys in runs.items()}
    rows = [(run, 3 * i - 20, key) for run, keys in runs.items() for i, key in enumerate(keys)]
    got = lru_hit_curve(spark.createDataFrame(rows, "run string, seq long, key string").repartition(3), block)
    assert Counter(map(tuple, got.collect())) == Counter(plain_curve(runs))


def test_curve_of_the_access_log(spark):
    tables = tables_dir("sf0.001")
    log = spark.read.parquet(f"{tables}/access_log.parquet").filter("workload = 'operational'").distinct().orderBy("seq").collect()
    runs = {}
    for r in log:
        runs.setdefault(r.run, []).append(r.key)
    got = jobs.lru_hit_curve(spark, tables)
    assert set(map(tuple, got.collect())) == plain_curve(runs)
    assert lru_hit_curve(spark.createDataFrame([], "run string, seq long, key string")).count() == 0
