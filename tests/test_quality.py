"""Each check reports failures on input that breaks it, and the gate raises."""

import pytest

from homeledger.operators import quality


def test_checks_fail_on_bad_data(spark):
    df = spark.createDataFrame([("a", 0.5), ("a", None), (None, 3.0), ("b", 2.0)],
                               "k string, x double")
    s, t = "suite", "t"
    report = quality.union_all([
        quality.check_not_null(df, s, t, "k"),
        quality.check_unique(df, s, t, "k"),
        quality.check_row_count(df, s, t, minimum=5),
        quality.check_between(df, s, t, "x", minimum=1),
        quality.check_column_set(spark, df, s, t, ["k", "y"]),
    ]).collect()
    assert [(r.check_name, r.failures, r.passed) for r in report] == [
        ("not_null", 1, False), ("unique", 1, False), ("row_count", 1, False),
        ("between", 1, False), ("column_set", 1, False)]
    with pytest.raises(quality.QualityGateFailed):
        quality.enforce(spark.createDataFrame(report, quality.REPORT_SCHEMA))


def test_checks_pass_on_good_data(spark):
    df = spark.createDataFrame([("a", 1.5), ("b", None)], "k string, x double")
    s, t = "suite", "t"
    report = quality.union_all([
        quality.check_not_null(df, s, t, "k"),
        quality.check_unique(df, s, t, "k"),
        quality.check_row_count(df, s, t, minimum=1, maximum=2),
        quality.check_between(df, s, t, "x", minimum=1),
        quality.check_column_set(spark, df, s, t, ["x", "k"]),
    ])
    assert quality.gate_passed(report)
    assert quality.enforce(report) is report


def test_empty_table_fails_row_count(spark):
    empty = spark.createDataFrame([], "k string")
    row = quality.check_row_count(empty, "s", "t").first()
    assert (row.failures, row.passed) == (1, False)


def test_jdbc_comment_statements_quote_text():
    from homeledger.sources.warehouse import comment_statements
    out = comment_statements("public.t", "it's a table", {"c": "a column"})
    assert out == ["COMMENT ON TABLE public.t IS 'it''s a table'",
                   "COMMENT ON COLUMN public.t.c IS 'a column'"]
