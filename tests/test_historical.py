import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import INVOICE_SCHEMA, close, line, rows_by
from patronage.operators import cleaning, historical
from patronage.operators.segments import DuplicateEdgesError
from patronage.plans import historical as plans
from patronage.plans.historical import historical_cltv_run


def fixture_lines():
    # Small invoice lines covering each cleaning rule and a repeated line.
    return [
        line("1001", "mug", 2, 10.0, 1),
        line("1001", "pen", 1, 5.0, 1),
        line("1002", "mug", 3, 10.0, 1),
        line("1003", "pen", 4, 5.0, 2),
        line("C1004", "mug", 2, 10.0, 2),
        line("10C5", "mug", 1, 10.0, 2),
        line("1006", "mug", 5, 10.0, 3),
        line("1006", "mug", 5, 10.0, 3),
        line("1007", "pen", 2, 5.0, 3),
        line("c1008", "mug", 4, 10.0, 4),
        line("1009", "gift", 1, 0.0, 5),
        line("1010", None, 9, 10.0, 5),
        line("1011", "mug", 1, 10.0, None),
        line("1012", "mug", 0, 10.0, 4),
        line("1013", "mug", -3, 10.0, 4),
        line(None, "mug", 1, 10.0, 4),
        line("1014", "mug", None, 10.0, 4),
        line("1015", "mug", 1, float("nan"), 4),
    ]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(fixture_lines(), INVOICE_SCHEMA)


def test_cleaning_rules(lines):
    assert lines.transform(cleaning.drop_cancellations).count() == 16
    assert lines.transform(cleaning.positive_quantity).count() == 15
    kept = cleaning.clean_invoice_lines(lines)
    assert sorted(r["invoice"] for r in kept.collect()) == sorted(
        ["1001", "1001", "1002", "1003", "1006", "1006", "1007", "c1008", "1009"]
    )


def test_quarantine_and_kept_rows_cover_the_input(lines):
    quarantined = cleaning.quarantined_lines(lines)
    reasons = {r["invoice"]: r["reason"] for r in quarantined.collect() if r["invoice"]}
    assert reasons["C1004"] == "cancellation"
    assert reasons["10C5"] == "cancellation"
    assert reasons["1012"] == "non_positive_quantity"
    assert reasons["1014"] == "non_positive_quantity"
    assert reasons["1010"] == "missing_value"
    assert reasons["1015"] == "missing_value"
    assert quarantined.count() + cleaning.clean_invoice_lines(lines).count() == lines.count()


def test_cleaning_counts(lines):
    counts = {r["step"]: (r["rows"], r["customers"]) for r in cleaning.cleaning_counts(lines).collect()}
    assert counts == {
        "input": (18, 5),
        "no_cancellation": (16, 5),
        "positive_quantity": (13, 5),
        "complete": (9, 5),
    }


def test_historical_metrics(lines):
    scored = rows_by(historical_cltv_run(lines), "customer_id")
    expected = {
        1: (2, 6, 55, 27.5, 0.4, 5.5, 11, 100.833333333, "B"),
        2: (1, 4, 20, 20, 0.2, 2, 4, 13.333333333, "D"),
        3: (2, 12, 110, 55, 0.4, 11, 22, 403.333333333, "A"),
        4: (1, 4, 40, 40, 0.2, 4, 8, 53.333333333, "C"),
        5: (1, 1, 0, 0, 0.2, 0, 0, 0, "D"),
    }
    assert set(scored) == set(expected)
    for cid, want in expected.items():
        row = scored[cid]
        got = [row[m] for m in historical.HISTORICAL_METRICS] + [row["segment"]]
        assert got[:2] == list(want[:2])
        assert all(close(g, w, 1e-8) for g, w in zip(got[2:8], want[2:8]))
        assert got[8] == want[8]


def test_cltv_identity(lines):
    """cltv = profit * revenue^2 / (N * churn) for every customer."""
    scored = historical_cltv_run(lines).collect()
    n = len(scored)
    churn = 1 - sum(1 for r in scored if r["total_transaction"] > 1) / n
    for r in scored:
        assert close(r["cltv"], 0.10 * r["total_price"] ** 2 / (n * churn), 1e-9)


def test_zero_churn_gives_null_value_and_segment(spark):
    rows = [line("1", "a", 1, 2.0, 1), line("2", "a", 1, 2.0, 1), line("3", "a", 1, 3.0, 2), line("4", "b", 1, 3.0, 2)]
    out = historical_cltv_run(spark.createDataFrame(rows, INVOICE_SCHEMA)).collect()
    assert all(r["cltv"] is None and r["segment"] is None for r in out)


def test_equal_edges_fail_the_job(spark):
    rows = [line(str(i), "a", 1, 1.0, i) for i in range(1, 6)]
    with pytest.raises(DuplicateEdgesError):
        historical_cltv_run(spark.createDataFrame(rows, INVOICE_SCHEMA)).collect()


def test_result_does_not_depend_on_partitioning(lines):
    a = sorted(historical_cltv_run(lines).collect())
    b = sorted(historical_cltv_run(lines.repartition(5, F.rand(7))).collect())
    assert [r["customer_id"] for r in a] == [r["customer_id"] for r in b]
    for x, y in zip(a, b):
        assert x["segment"] == y["segment"] and close(x["cltv"], y["cltv"])


def test_segment_summary_keeps_empty_segments(spark, lines):
    scored = historical_cltv_run(lines)
    summary = rows_by(historical.segment_summary(scored), "segment")
    assert set(summary) == set("DCBA")
    assert summary["D"]["cltv_count"] == 2
    assert close(summary["A"]["total_price_sum"], 110)


def test_years_are_separate_and_one_can_be_rerun(spark, scratch):
    bought = [(c, n, y) for y in (2022, 2023) for c in range(1, 9) for n in range(c % 3 + 1)]
    rows = [
        line(f"{y}{c}{n}", "MUG", 1 + c, 2.0 + c * n + y % 10, c, when=dt.datetime(y, 5, 1 + n)) for c, n, y in bought
    ]
    lines = spark.createDataFrame(rows, INVOICE_SCHEMA)
    both = plans.historical_cltv_by_year(lines, f"{scratch}/years")
    got = {(r["year"], r["customer_id"]): (r["cltv"], r["segment"]) for r in both.collect()}
    for year in (2022, 2023):
        alone = plans.historical_cltv_run(lines.where(F.year("invoice_date") == year))
        for r in alone.collect():
            value, segment = got.pop((year, r["customer_id"]))
            assert close(value, r["cltv"]) and segment == r["segment"]
    assert not got
    more = lines.union(spark.createDataFrame([line("x", "MUG", 50, 9.0, 1, when=dt.datetime(2023, 7, 1))], INVOICE_SCHEMA))
    again = plans.historical_cltv_by_year(more.where(F.year("invoice_date") == 2023), f"{scratch}/years", years=[2023])
    totals = {r["year"]: r["n"] for r in again.groupBy("year").agg(F.sum("total_transaction").alias("n")).collect()}
    assert totals == {2022: len(bought) // 2, 2023: len(bought) // 2 + 1}


def test_labels_agree_with_percentiles_of_the_written_values(spark, lines):
    rows = [r for r in plans.historical_cltv_run(lines).collect() if r["cltv"] is not None]
    edges = np.percentile([r["cltv"] for r in rows], [25, 50, 75])
    assert all(r["segment"] == "DCBA"[sum(r["cltv"] > e for e in edges)] for r in rows)
