"""Which texts of the epoch-second sum count as whole numbers."""

from decimal import Decimal

from playmetrics.operators.quality import parse_chart_metrics


def test_whole_is_told_from_the_text(spark):
    texts = {"5": 5, "5.000": 5, "5.000000001": None, "1e3": 1000, "1e-9": None, "1.5e1": 15, "20e-1": 2,
             "0.0": 0, "9" * 38: 10 ** 38 - 1}
    rows = spark.createDataFrame([("2024-03-01", "1", "1", text, "1.5") for text in texts],
                                 "report_date string, total_listens string, unique_users string, "
                                 "total_listening_time string, avg_listening_time_per_user string")
    got = {r.total_listening_time: r for r in parse_chart_metrics(rows).collect()}
    for text, value in texts.items():
        assert got[text].accepted == (value is not None), text
        assert got[text]["_total_listening_time"] == (None if value is None else Decimal(value)), text
