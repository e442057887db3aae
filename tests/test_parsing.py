"""Numbers read from text."""

from pyspark.sql import functions as F


def test_each_text_is_matched_once_when_numbers_are_parsed(spark):
    from barflow.functions.parsing import parse_numbers

    rows = spark.createDataFrame([(" 1.5\t", "7"), ("1e999", "7.0"), ("NaN", " -3 "), (None, "")], "a string, b string")
    parsed = parse_numbers(rows, {"x": F.col("a"), "n": F.col("b")}, {"n"}).select("x", "n")
    assert [tuple(r) for r in parsed.collect()] == [(1.5, 7), (None, None), (None, -3), (None, None)]
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 2
