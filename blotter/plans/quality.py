"""Data-quality checks: rule suites, column sets, district drift, key checks.

A suite is evaluated as ONE aggregation over the target: every rule becomes
an aggregate expression, so a suite costs one scan however many rules it
holds, and one of a single column for each rule that asks for unique values. Rules are configuration (a small table), read once on the driver to
build those expressions; the data never leaves the executors.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DataType, IntegerType, LongType, NumericType, StringType, StructField, StructType, TimestampType,
)

from blotter.functions import simple_type_name

KNOWN_RULES = ("not_null", "unique", "matches_regex", "between", "row_count_between", "of_type", "in_set")

REPORT_SCHEMA = StructType([
    StructField("suite", StringType()), StructField("rule_id", IntegerType()),
    StructField("rule_type", StringType()), StructField("column_name", StringType()),
    StructField("unexpected", LongType()), StructField("status", StringType()),
    StructField("severity", StringType()), StructField("detail", StringType()),
    StructField("suite_passed", BooleanType()),
])


class SuiteFailed(RuntimeError):
    """A critical rule failed; the run must stop."""


@dataclass(frozen=True)
class Rule:
    rule_id: int | None
    rule_type: str
    column_name: str | None = None
    params: dict = field(default_factory=dict)
    severity: str | None = None


def load_rules(rules: DataFrame, suite: str) -> list[Rule]:
    """The rules of one suite from a rule table (params as JSON text), by rule_id."""
    out = []
    for r in rules.where(F.col("suite") == suite).orderBy("rule_id").collect():
        params = json.loads(r["params"]) if r["params"] else {}
        out.append(Rule(r["rule_id"], r["rule_type"], r["column_name"], params or {}, r["severity"]))
    return out


def _readable_as(c: Column, kind: DataType, values: list) -> Column:
    """The column in a form that compares with `values`: text against numbers as a number, NULL where unreadable."""
    if isinstance(kind, StringType) and any(isinstance(v, (int, float)) for v in values):
        return c.try_cast("double")
    if isinstance(kind, NumericType) and any(isinstance(v, str) for v in values):
        return c.cast("string")
    return c


def _between(c: Column, params: dict) -> Column:
    cond = F.lit(True)
    if params.get("min_value") is not None:
        cond = cond & (c >= F.lit(params["min_value"]))
    if params.get("max_value") is not None:
        cond = cond & (c <= F.lit(params["max_value"]))
    return F.coalesce(cond, F.lit(False))


def _rule_parts(target: DataFrame, rule: Rule, rows: Column) -> tuple[Column | None, Column]:
    """(aggregate for `unexpected`, status given that value)."""
    columns = dict((f.name, f.dataType) for f in target.schema.fields)
    name = rule.column_name
    if rule.rule_type not in KNOWN_RULES:
        return None, F.lit("SKIPPED")
    if rule.rule_type == "row_count_between":
        ok = _between(rows, rule.params)
        return rows, F.when(ok, "PASS").otherwise("FAIL")
    if name not in columns:
        return None, F.lit("FAIL")
    c = F.col(f"`{name}`")
    if rule.rule_type == "not_null":
        agg = F.count_if(c.isNull())
    elif rule.rule_type == "unique":
        agg = F.count(F.lit(1)) - F.count_distinct(F.struct(c))
    elif rule.rule_type == "matches_regex":
        agg = F.count_if(c.isNotNull() & ~c.cast("string").rlike(rule.params.get("regex", "")))
    elif rule.rule_type == "between":
        bounds = [rule.params.get("min_value"), rule.params.get("max_value")]
        agg = F.count_if(c.isNotNull() & ~_between(_readable_as(c, columns[name], bounds), rule.params))
    elif rule.rule_type == "in_set":
        values = list(rule.params.get("value_set") or [])
        inside = F.coalesce(_readable_as(c, columns[name], values).isin(values), F.lit(False)) if values else F.lit(False)
        agg = F.count_if(c.isNotNull() & ~inside)
    else:  # of_type: compared on the schema, no data needed
        same = simple_type_name(columns[name]) == str(rule.params.get("type", ""))
        agg = F.lit(0 if same else 1)
    return agg, None


def evaluate_suite(target: DataFrame, rules: list[Rule], suite: str) -> DataFrame:
    """One row per rule: unexpected count, PASS/FAIL/SKIPPED, severity, suite verdict.

    Only a failed `critical` rule fails the suite. A column a rule names but
    the target lacks is a FAIL, not an error.
    """
    rows = F.count(F.lit(1))
    aggs, distinct, status_of = [rows.alias("__rows")], [], {}
    for i, rule in enumerate(rules):
        agg, status = _rule_parts(target, rule, F.col("__rows"))
        if agg is not None and rule.rule_type != "row_count_between":
            (distinct if rule.rule_type == "unique" else aggs).append(agg.cast("bigint").alias(f"__u{i}"))
        status_of[i] = status
    one = target.agg(*aggs)
    for agg in distinct:  # on its own, else every value would be shuffled with the counts of all other rules
        one = one.crossJoin(target.agg(agg))
    structs, statuses = [], []
    for i, rule in enumerate(rules):
        if rule.rule_type == "row_count_between":
            unexpected = F.col("__rows").cast("bigint")
            status = status_of[i]
        elif f"__u{i}" in one.columns:
            unexpected = F.col(f"__u{i}")
            status = F.when(unexpected == 0, "PASS").otherwise("FAIL")
        else:
            unexpected = F.lit(None).cast("bigint")
            status = status_of[i]
        statuses.append((rule, status))
        structs.append(F.struct(
            F.lit(rule.rule_id).cast("int").alias("rule_id"), F.lit(rule.rule_type).alias("rule_type"),
            F.lit(rule.column_name).cast("string").alias("column_name"), unexpected.alias("unexpected"),
            status.alias("status"), F.lit(rule.severity or "info").alias("severity")))
    passed = F.lit(True)
    for rule, status in statuses:
        if (rule.severity or "info") == "critical":
            passed = passed & (status != "FAIL")
    if not structs:
        empty = "rule_id int, rule_type string, column_name string, unexpected bigint, status string, " \
                "severity string, suite string, suite_passed boolean"
        return target.sparkSession.createDataFrame([], empty)
    report = one.select(F.inline(F.array(*structs)), passed.alias("suite_passed"))
    return report.select(F.lit(suite).alias("suite"), "rule_id", "rule_type", "column_name", "unexpected",
                         "status", "severity", "suite_passed")


def with_allowed(rules: list[Rule], allowed: DataFrame, column: str = "district") -> list[Rule]:
    """The rules with every `in_set` on `column` testing against the allow-list (a small table), unless it is empty."""
    values = sorted(r[0] for r in allowed.select(allowed.columns[0]).distinct().collect() if r[0] is not None)
    return [replace(r, params={**r.params, "value_set": values}) if values and (r.rule_type, r.column_name) == ("in_set", column) else r
            for r in rules]


def run_suite(target: DataFrame, rule_table: DataFrame, suite: str, allowed: DataFrame | None = None) -> DataFrame:
    """Evaluate the named suite of a rule table against any target.

    With `allowed`, district rules test against that list instead of their own values.
    """
    rules = load_rules(rule_table, suite)
    return evaluate_suite(target, with_allowed(rules, allowed) if allowed is not None else rules, suite)


def column_check(df: DataFrame, expected, ignore=()) -> DataFrame:
    """Rows for expected columns absent (missing) and present but unexpected."""
    present = list(df.columns)
    rows = [(c, "missing") for c in expected if c not in present]
    rows += [(c, "unexpected") for c in present if c not in expected and c not in ignore]
    return df.sparkSession.createDataFrame(rows, "column_name string, problem string")


def district_drift(values: DataFrame, allowed: DataFrame, column: str = "district") -> DataFrame:
    """Distinct non-NULL values against an allow-list: `new` and `missing` rows."""
    seen = values.select(F.col(column).alias("v")).where(F.col("v").isNotNull()).distinct()
    ok = allowed.select(F.col(allowed.columns[0]).alias("a")).where(F.col("a").isNotNull()).distinct()
    both = seen.join(ok, seen["v"] == ok["a"], "full_outer")
    return both.where(F.col("v").isNull() | F.col("a").isNull()).select(
        F.coalesce("v", "a").cast("int").alias(column),
        F.when(F.col("a").isNull(), "new").otherwise("missing").alias("status")).orderBy(column)


def extend_allowed(allowed: DataFrame, drift: DataFrame, column: str = "district") -> DataFrame:
    """Allow-list ∪ newly seen values, ascending; never removes a value."""
    base = allowed.select(F.col(allowed.columns[0]).cast("int").alias(column), F.lit(False).alias("is_new"))
    new = drift.where(F.col("status") == "new").select(F.col(column).cast("int"), F.lit(True).alias("is_new"))
    return base.unionByName(new).groupBy(column).agg(F.min("is_new").alias("is_new")).orderBy(column)


def drift_summary_row(drift: DataFrame, column: str = "district") -> DataFrame:
    """One report row summarising drift: count, PASS/WARN and the lists as text."""
    def listed(status):
        vals = F.array_sort(F.collect_list(F.when(F.col("status") == status, F.col(column))))
        return F.concat(F.lit("["), F.array_join(F.transform(vals, lambda v: v.cast("string")), ", "), F.lit("]"))
    return drift.agg(F.count(F.lit(1)).alias("n"), listed("new").alias("new"), listed("missing").alias("missing")) \
        .select(
            F.lit(None).cast("int").alias("rule_id"), F.lit("drift").alias("rule_type"),
            F.lit(column).alias("column_name"), F.col("n").cast("bigint").alias("unexpected"),
            F.when(F.col("n") == 0, "PASS").otherwise("WARN").alias("status"), F.lit("warning").alias("severity"),
            F.concat(F.lit("new="), "new", F.lit(" missing="), "missing").alias("detail"))


def columns_row(df: DataFrame, expected, ignore=()) -> DataFrame:
    """One report row for the column-set check (WARN on any difference)."""
    problems = column_check(df, expected, ignore)
    return problems.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(None).cast("int").alias("rule_id"), F.lit("columns").alias("rule_type"),
        F.lit(None).cast("string").alias("column_name"), F.col("n").cast("bigint").alias("unexpected"),
        F.when(F.col("n") == 0, "PASS").otherwise("WARN").alias("status"), F.lit("warning").alias("severity"),
        F.lit(None).cast("string").alias("detail"))


def with_verdict(report: DataFrame) -> DataFrame:
    """Recompute suite_passed over all rows: false only when a critical rule FAILed."""
    from pyspark.sql import Window
    whole = Window.partitionBy()
    failed = F.max(((F.col("severity") == "critical") & (F.col("status") == "FAIL")).cast("int")).over(whole)
    return report.withColumn("suite_passed", F.coalesce(failed, F.lit(0)) == 0)


def save_report(report: DataFrame, path: str, run_at: dt.datetime) -> None:
    """Append a report as JSON partitioned by suite and run date."""
    (report.withColumn("run_at", F.lit(run_at).cast("timestamp"))
     .withColumn("run_date", F.lit(run_at.date()).cast("date"))
     .write.mode("append").partitionBy("suite", "run_date").json(path))


def gate(report: DataFrame) -> bool:
    """Raise SuiteFailed when the report's suite did not pass; returns True otherwise."""
    verdict = report.agg(F.min(F.col("suite_passed").cast("int"))).first()[0]
    if verdict is not None and verdict == 0:
        raise SuiteFailed("a critical rule failed")
    return True


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType(REPORT_SCHEMA.fields + [StructField("run_at", TimestampType())])
    return spark.read.schema(schema).json(path).select(*[f.name for f in schema.fields])


def quality_summary(reports: DataFrame) -> DataFrame:
    """Per suite: the latest run, rules passed and failed, pass percentage, verdict."""
    from pyspark.sql import Window
    latest = F.max("run_at").over(Window.partitionBy("suite"))
    rows = reports.withColumn("last_run", latest).where(F.col("run_at") == F.col("last_run"))
    return rows.groupBy("suite", "last_run").agg(
        F.count(F.lit(1)).alias("rules"), F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status") == "FAIL").alias("failed"), F.min("suite_passed").alias("suite_passed"),
    ).select("suite", "last_run", F.col("rules").cast("bigint"), F.col("passed").cast("bigint"),
             F.col("failed").cast("bigint"),
             F.round(F.col("passed").cast("decimal(38,12)") * 100 / F.col("rules").cast("decimal(38,12)"), 1)
             .cast("double").alias("pass_pct"), "suite_passed").orderBy("suite")


def key_checks(star) -> DataFrame:
    """Key integrity before publishing: dimension keys unique and not NULL; every
    non-NULL fact key resolves. One row per check with its violation count."""
    checks = []
    for dim, key in (("dim_time", "time_id"), ("dim_offense", "offense_id"), ("dim_location", "location_id"),
                     ("dim_case", "case_id")):
        d = star.table(dim)
        checks.append(d.agg(F.count_if(F.col(key).isNull()).alias("n")).select(
            F.lit(dim).alias("table_name"), F.lit(f"{key} not null").alias("check"), "n"))
        dup = d.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
        checks.append(dup.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("n")).select(
            F.lit(dim).alias("table_name"), F.lit(f"{key} unique").alias("check"), "n"))
        orphans = star.fact.where(F.col(key).isNotNull()).join(d.select(key), key, "left_anti")
        checks.append(orphans.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("fact_crime").alias("table_name"), F.lit(f"{key} resolves").alias("check"), "n"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("table_name", "check", F.col("n").cast("bigint").alias("violations"))


def orphan_keys(star) -> DataFrame:
    """Fact rows whose key to each dimension is NULL or unmatched, PASS/FAIL per dimension."""
    parts = []
    for dim, key in (("dim_time", "time_id"), ("dim_offense", "offense_id"), ("dim_case", "case_id"),
                     ("dim_location", "location_id")):
        d = star.table(dim).select(key).where(F.col(key).isNotNull())
        nulls = star.fact.where(F.col(key).isNull()).select(key)
        unmatched = star.fact.where(F.col(key).isNotNull()).select(key).join(d, key, "left_anti")
        n = nulls.unionByName(unmatched).agg(F.count(F.lit(1)).alias("orphans"))
        parts.append(n.select(F.lit(dim).alias("dimension"), F.lit(key).alias("key_column"),
                              F.col("orphans").cast("bigint"),
                              F.when(F.col("orphans") == 0, "PASS").otherwise("FAIL").alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class ModelTests:
    """Declared tests of one model: not-NULL columns and unique column sets."""

    not_null: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()


def run_model_tests(models: dict[str, tuple[DataFrame, ModelTests]]) -> DataFrame:
    """One row per test with failures and PASS/FAIL; one aggregation per model.

    not_null counts NULLs; unique counts every extra occurrence of a value
    (or combination), ignoring NULLs.
    """
    parts = []
    for name, (df, tests) in models.items():
        structs, aggs = [], []
        for i, c in enumerate(tests.not_null):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
            structs.append((c, "not_null", f"n{i}"))
        for j, cols in enumerate(tests.unique):
            complete = F.lit(True)
            for c in cols:
                complete = complete & F.col(c).isNotNull()
            aggs.append((F.count_if(complete) - F.count_distinct(*[F.col(c) for c in cols])).alias(f"u{j}"))
            structs.append((",".join(cols), "unique", f"u{j}"))
        if not aggs:
            continue
        one = df.agg(*aggs)
        rows = one.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("model"), F.lit(c).alias("column_name"), F.lit(t).alias("test"),
                     F.col(a).cast("bigint").alias("failures")) for c, t, a in structs])))
        parts.append(rows.withColumn("status", F.when(F.col("failures") == 0, "PASS").otherwise("FAIL")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
