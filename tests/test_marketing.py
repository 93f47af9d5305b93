import datetime as dt

from helpers import CHANNEL_SCHEMA, INVOICE_SCHEMA, channel, line, rows_by
from patronage.plans.marketing import cohort_retention, rfm_scores


def test_cohorts(spark):
    day = lambda month, d=3: dt.datetime(2023, month, d)
    rows = [
        line("1", "MUG", 1, 10.0, 1, when=day(1)),
        line("2", "MUG", 2, 10.0, 1, when=day(3)),
        line("3", "MUG", 1, 30.0, 2, when=day(1, 30)),
        line("4", "MUG", 1, 5.0, 3, when=day(3)),
    ]
    got = {
        (r["cohort_month"].month, r["months_since"]): tuple(r)[2:]
        for r in cohort_retention(spark.createDataFrame(rows, INVOICE_SCHEMA)).collect()
    }
    assert got == {
        (1, 0): (2, 2, 1.0, 40.0, 20.0),
        (1, 1): (2, 0, 0.0, 0.0, 20.0),
        (1, 2): (2, 1, 0.5, 20.0, 30.0),
        (3, 0): (1, 1, 1.0, 5.0, 5.0),
    }


def test_cohorts_without_lines(spark):
    assert cohort_retention(spark.createDataFrame([], INVOICE_SCHEMA)).count() == 0


def test_scores_of_missing_and_equal_values(spark):
    rows = [channel(f"k{i}", "2020-01-01", f"2021-05-{10 + i}", float(i), 0.0, 10.0, 0.0) for i in range(1, 6)]
    rows.append(channel("odd", "2020-01-01", "2021-02-30", None, 1.0, 10.0, 0.0))
    got = rows_by(rfm_scores(spark.createDataFrame(rows, CHANNEL_SCHEMA)), "master_id")
    assert [got[f"k{i}"]["rfm_score"] for i in range(1, 6)] == ["111", "221", "331", "441", "551"]
    assert got["odd"]["recency_score"] is None and got["odd"]["rfm_score"] is None and got["odd"]["monetary_score"] == 1
