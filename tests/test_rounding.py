"""round_exact agrees with Python's round on the exact binary value."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlens.functions.numeric import round_exact

# Six-decimal coordinates, many of them exactly on half steps at 3 and 5 places.
coords = st.one_of(
    st.integers(min_value=-180_000_000, max_value=180_000_000).map(lambda i: i / 1e6),
    st.integers(min_value=-360_000, max_value=360_000).map(lambda i: i / 2000.0),
    st.integers(min_value=-36_000_000, max_value=36_000_000).map(lambda i: i / 200000.0),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(coords, min_size=50, max_size=200))
def test_matches_python_round(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", *[round_exact(F.col("x"), n).alias(f"r{n}") for n in (1, 2, 3, 5)]).collect()
    for row in got:
        for n in (1, 2, 3, 5):
            want = round(row["x"], n)
            assert row[f"r{n}"] == want or (math.isclose(row[f"r{n}"], want, abs_tol=0) and row[f"r{n}"] == 0), \
                (row["x"], n, row[f"r{n}"], want)


def test_special_values(spark):
    rows = [(None,), (float("nan"),), (float("inf"),), (-0.0,), (1e300,), (0.0625,), (2.675,), (-33.4485,)]
    got = spark.createDataFrame(rows, "x double").select(round_exact(F.col("x"), 3).alias("r")).collect()
    r = [row["r"] for row in got]
    assert r[0] is None and math.isnan(r[1]) and r[2] == float("inf")
    assert r[4] == 1e300 and r[5] == round(0.0625, 3) and r[6] == round(2.675, 3) and r[7] == round(-33.4485, 3)
