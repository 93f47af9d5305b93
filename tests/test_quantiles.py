import numpy as np
import pytest

from patronage.functions.quantiles import approx_quantiles, exact_quantiles, group_quantiles
from patronage.functions.running import in_ranges, running_totals
from patronage.operators.segments import DuplicateEdgesError, check_edges, label_by_edges, quartile_edges
from pyspark.sql import functions as F

PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v double")


@pytest.mark.parametrize("collect_limit", [100_000, 7])
def test_exact_quantiles_match_linear_interpolation(spark, collect_limit):
    rng = np.random.default_rng(3)
    values = [float(v) for v in rng.lognormal(3, 1.5, 3000).round(2)] + [5.0] * 400 + [None, float("nan")]
    got = exact_quantiles(frame(spark, values), {"v": PROBS}, accuracy=100, collect_limit=collect_limit)["v"]
    clean = np.array([v for v in values if v is not None and not np.isnan(v)])
    want = np.percentile(clean, [p * 100 for p in PROBS], method="linear")
    assert np.allclose(got, want, rtol=1e-12, atol=1e-12)


def test_heavy_ties_resolve(spark):
    values = [1.0] * 500 + [2.0] * 500 + [3.0]
    got = exact_quantiles(frame(spark, values), {"v": [0.25, 0.5, 0.75]}, accuracy=50, collect_limit=2)["v"]
    assert got == list(np.percentile(values, [25, 50, 75]))


def test_empty_column_gives_none(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(df, {"v": [0.5]})["v"] == [None]


def test_approx_rank_error(spark):
    values = [float(v) for v in range(10000)]
    got = approx_quantiles(frame(spark, values), {"v": [0.25, 0.5]}, accuracy=10000)["v"]
    assert abs(got[0] - 2500) <= 100 and abs(got[1] - 5000) <= 100


def test_segment_edges(spark):
    df = frame(spark, [1.0, 2.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0, None])
    edges = quartile_edges(df, "v")
    assert edges == [1, 2, 2.5, 4.25, 6]
    labels = [r[0] for r in df.select(label_by_edges(F.col("v"), edges)).collect()]
    assert labels == ["D", "D", "D", "D", "B", "B", "A", "A", None]


def test_duplicate_edges_raise(spark):
    edges = quartile_edges(frame(spark, [1.0, 1.0, 1.0, 1.0, 2.0]), "v")
    with pytest.raises(DuplicateEdgesError):
        check_edges(edges)


@pytest.mark.parametrize("accuracy, collect_limit", [(10, 3), (200, 3), (10000, 50)])
def test_several_columns_against_numpy(spark, accuracy, collect_limit):
    rng = np.random.default_rng(11)
    n = 2500
    ties = rng.integers(0, 6, n).astype(float)
    spread = rng.normal(0, 1e6, n).round(1)
    skewed = np.where(rng.random(n) < 0.9, 0.0, rng.exponential(50, n))
    rows = [(float(a), float(b), float(c)) for a, b, c in zip(ties, spread, skewed)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    probs = [0.0, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]
    got = exact_quantiles(df, {"a": probs, "b": probs, "c": probs}, accuracy=accuracy, collect_limit=collect_limit)
    for name, column in (("a", ties), ("b", spread), ("c", skewed)):
        want = np.percentile(column, [p * 100 for p in probs], method="linear")
        assert np.allclose(got[name], want, rtol=1e-12, atol=1e-9), name


def test_running_totals_of_one_large_key(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(F.lit(1500)).alias("k"), F.col("id").alias("at"))
    small_ranges = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(small_ranges, "false")
    try:
        ranges = in_ranges(rows, "k", "at")
    finally:
        spark.conf.unset(small_ranges)
    assert ranges.where("k = 1500").select("_part").distinct().count() > 1
    got = running_totals(ranges, "k", ["at"], {"n": F.lit(1), "sum": F.col("at")}).where("k = 1500").orderBy("at").collect()
    total = 0
    for n, r in enumerate(got, 1):
        total += r["at"]
        assert (r["n"], r["sum"]) == (n, total)


def test_quantiles_of_many_groups(spark):
    rng = np.random.default_rng(8)
    groups = {g: rng.lognormal(2, 1, int(rng.integers(1, 40))).round(1).tolist() for g in range(60)}
    groups |= {100: rng.normal(size=4000).tolist(), 101: [5.0] * 3000 + [7.0] * 3001, 102: [1.0, None, float("nan"), 2.0], 103: [None]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [(None, 1.0)]
    out = group_quantiles(spark.createDataFrame(rows, "g int, v double").repartition(4), "g", "v", PROBS)
    got = {r.g: r.edges for r in out.collect()}
    assert set(got) == set(groups) - {103}
    for g, edges in got.items():
        alone = exact_quantiles(frame(spark, groups[g]), {"v": PROBS})["v"] if g >= 100 else None
        values = [v for v in groups[g] if v is not None and v == v]
        assert np.allclose(edges, np.percentile(values, [p * 100 for p in PROBS]), rtol=1e-12)
        assert alone is None or edges == alone
