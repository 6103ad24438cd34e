
from blotter.plans import quality as Q


def report(spark, df, rules):
    return {r["rule_id"]: r for r in Q.evaluate_suite(df, rules, "t").collect()}


def test_each_rule_kind_passes_and_fails(spark):
    df = spark.createDataFrame([(1, "AB123456", 41.9, 3, "x"), (1, "bad", 50.0, 31, None), (None, None, None, None, "y")],
                               "id int, case_number string, lat double, district int, s string")
    rules = [
        Q.Rule(1, "not_null", "id", {}, "critical"),
        Q.Rule(2, "unique", "id", {}, "critical"),
        Q.Rule(3, "matches_regex", "case_number", {"regex": r"^[A-Z]{2}\d{6}$"}, "warning"),
        Q.Rule(4, "between", "lat", {"min_value": 41.644, "max_value": 42.023}, "warning"),
        Q.Rule(5, "row_count_between", None, {"min_value": 1000}, "critical"),
        Q.Rule(6, "of_type", "id", {"type": "int"}, "critical"),
        Q.Rule(7, "in_set", "district", {"value_set": list(range(1, 26))}, "warning"),
        Q.Rule(8, "increasing", "id", {}, None),
        Q.Rule(9, "not_null", "no_such_column", {}, "warning"),
        Q.Rule(10, "between", "lat", {"max_value": 45}, None),
    ]
    got = report(spark, df, rules)
    assert (got[1]["unexpected"], got[1]["status"]) == (1, "FAIL")
    assert (got[2]["unexpected"], got[2]["status"]) == (1, "FAIL")  # 1, 1, NULL: three rows, two values
    assert (got[3]["unexpected"], got[4]["unexpected"], got[7]["unexpected"]) == (1, 1, 1)
    assert (got[5]["unexpected"], got[5]["status"]) == (3, "FAIL")
    assert (got[6]["unexpected"], got[6]["status"]) == (0, "PASS")
    assert (got[8]["unexpected"], got[8]["status"], got[8]["severity"]) == (None, "SKIPPED", "info")
    assert got[9]["status"] == "FAIL"
    assert (got[10]["unexpected"], got[10]["status"]) == (1, "FAIL")
    assert all(r["suite_passed"] is False for r in got.values())


def test_only_critical_failures_fail_the_suite(spark):
    df = spark.createDataFrame([(None,)], "id int")
    warn = report(spark, df, [Q.Rule(1, "not_null", "id", {}, "warning"), Q.Rule(2, "unique", "id", {}, None)])
    assert warn[1]["status"] == "FAIL" and warn[1]["suite_passed"] is True


def test_empty_target_fails_only_row_count(spark):
    df = spark.createDataFrame([], "id int")
    got = report(spark, df, [Q.Rule(1, "not_null", "id", {}, "critical"),
                             Q.Rule(2, "row_count_between", None, {"min_value": 1}, "critical")])
    assert (got[1]["unexpected"], got[1]["status"]) == (0, "PASS")
    assert (got[2]["unexpected"], got[2]["status"]) == (0, "FAIL")


def test_model_unique_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (None,), (None,), (2,), (2,), (2,)], "v int")
    got = {(r["test"]): r["failures"] for r in
           Q.run_model_tests({"m": (df, Q.ModelTests(("v",), (("v",),)))}).collect()}
    assert got == {"not_null": 2, "unique": 2}


def test_drift_and_extension(spark):
    allowed = spark.createDataFrame([(i,) for i in range(1, 26)], "district int")
    seen = spark.createDataFrame([(i,) for i in range(1, 28)] + [(None,)], "district int")
    drift = Q.district_drift(seen, allowed)
    assert [(r[0], r[1]) for r in drift.collect()] == [(26, "new"), (27, "new")]
    fewer = spark.createDataFrame([(i,) for i in range(1, 24)], "district int")
    assert [(r[0], r[1]) for r in Q.district_drift(fewer, allowed).collect()] == [(24, "missing"), (25, "missing")]
    ext = Q.extend_allowed(allowed, drift).collect()
    assert len(ext) == 27 and [r["district"] for r in ext if r["is_new"]] == [26, 27]
    summary = Q.drift_summary_row(drift).first()
    assert summary["detail"] == "new=[26, 27] missing=[]" and summary["status"] == "WARN"


def test_column_check(spark):
    df = spark.createDataFrame([(1, 2)], "a int, z int")
    got = sorted(tuple(r) for r in Q.column_check(df, ["a", "b"]).collect())
    assert got == [("b", "missing"), ("z", "unexpected")]
    assert Q.column_check(df, ["a"], ignore=["z"]).count() == 0


def test_unique_values_are_shuffled_without_other_rules(spark):
    import re
    from blotter.plans.quality import Rule, evaluate_suite
    target = spark.createDataFrame([(1, "a"), (1, None), (None, "b"), (None, "c"), (2, "d")], "k int, v string")
    report = evaluate_suite(target, [Rule(1, "unique", "k"), Rule(2, "not_null", "v"), Rule(3, "unique", "v")], "s")
    assert {r["rule_id"]: r["unexpected"] for r in report.collect()} == {1: 2, 2: 1, 3: 0}
    plan = evaluate_suite(target, [Rule(1, "unique", "k"), Rule(2, "not_null", "v")], "s")._jdf.queryExecution().executedPlan().toString()
    keyed = [line for line in plan.splitlines() if re.search(r"keys=\[[^\]]", line) and "partial_" in line]
    assert keyed and all(line.count("partial_") == 1 for line in keyed)
