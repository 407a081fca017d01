"""Data-quality rules on output tables.

A rule set is a small configuration table (one row per rule). It is read
once to build the checks; the checks themselves run as Spark aggregates over
the tables: all not-NULL and accepted-values rules of a table share one pass,
and each uniqueness rule is one grouped count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RULE_FIELDS = ["rule_id", "target_table", "column_name", "rule_kind", "accepted", "expected_count", "scope"]


def load_checks(rules: DataFrame) -> tuple[list[dict], DataFrame]:
    """(the distinct checks that the rules ask for, as dicts; each rule's check_id,
    the rule_id of the first rule with the same check). Tables, columns and kinds
    bound the checks, however many rules repeat them."""
    same = Window.partitionBy(*[c for c in RULE_FIELDS if c != "rule_id"])
    numbered = rules.select(*RULE_FIELDS).withColumn("check_id", F.min("rule_id").over(same))
    checks = numbered.where("rule_id = check_id").select(*RULE_FIELDS).collect()
    return [r.asDict() for r in checks], numbered.select("rule_id", "check_id", "target_table")


def _in_scope(rule: dict, day: dt.date | None) -> Column:
    if rule["scope"] == "yesterday":
        if day is None:
            raise ValueError("a rule scoped to yesterday needs a run date")
        return F.col("date") == F.lit(day)
    return F.lit(True)


def _column(table: DataFrame, rule: dict) -> Column | None:
    """The rule's column, or None when the rule names no column of the
    table; such a rule has nothing to check and finds no failures."""
    name = rule["column_name"]
    if name is None or name not in table.columns:
        return None
    return F.col(name)


def _accepted(rule: dict) -> list[str]:
    return [v for v in (rule["accepted"] or []) if v is not None]


def rule_failures(tables: dict[str, DataFrame], rules: list[dict], day: dt.date | None) -> DataFrame:
    """(rule_id, failures) for every rule.

    not_null: rows in scope whose column is NULL. unique: distinct non-NULL
    values on more than one row in scope. accepted_values: distinct non-NULL
    values in scope outside the list. column_count: 0 if the table has the
    expected width, else 1.
    """
    spark = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []
    by_table: dict[str, list[dict]] = {}
    for rule in rules:
        if rule["target_table"] not in tables:
            raise ValueError(f"rule {rule['rule_id']}: unknown table {rule['target_table']}")
        by_table.setdefault(rule["target_table"], []).append(rule)
    for name, table_rules in by_table.items():
        table = tables[name]
        aggs = []
        for rule in table_rules:
            kind, rid = rule["rule_kind"], rule["rule_id"]
            scope = _in_scope(rule, day)
            c = _column(table, rule) if kind != "column_count" else None
            if kind in ("not_null", "accepted_values", "unique") and c is None:
                aggs.append(F.lit(0).cast("bigint").alias(f"r{rid}"))
            elif kind == "not_null":
                aggs.append(F.count_if(scope & c.isNull()).alias(f"r{rid}"))
            elif kind == "accepted_values":
                bad = scope & c.isNotNull() & ~c.isin(_accepted(rule))
                aggs.append(F.count_distinct(F.when(bad, c)).alias(f"r{rid}"))
            elif kind == "unique":
                repeated = (
                    table.where(scope & c.isNotNull())
                    .groupBy(c.alias("_v"))
                    .count()
                    .where(F.col("count") > 1)
                    .agg(F.count(F.lit(1)).alias("failures"))
                )
                parts.append(repeated.select(F.lit(rid).cast("bigint").alias("rule_id"), "failures"))
            elif kind == "column_count":
                width = len(table.columns)
                failed = 0 if width == rule["expected_count"] else 1
                parts.append(
                    spark.range(1).select(
                        F.lit(rid).cast("bigint").alias("rule_id"),
                        F.lit(failed).cast("bigint").alias("failures"),
                    )
                )
            else:
                raise ValueError(f"rule {rid}: unknown kind {kind}")
        if aggs:
            one_row = table.agg(*aggs)
            stacked = one_row.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(int(r["rule_id"])).cast("bigint").alias("rule_id"),
                                F.col(f"r{r['rule_id']}").cast("bigint").alias("failures"),
                            )
                            for r in table_rules
                            if r["rule_kind"] in ("not_null", "accepted_values")
                            or (r["rule_kind"] == "unique" and _column(table, r) is None)
                        ]
                    )
                ).alias("_x")
            ).select("_x.rule_id", "_x.failures")
            parts.append(stacked)
    out = spark.createDataFrame([], "rule_id bigint, failures bigint")
    for p in parts:
        out = out.unionByName(p)
    return out


def check_results(tables: dict[str, DataFrame], rules_df: DataFrame, day: dt.date | None) -> DataFrame:
    """One row per rule: rule_id, target_table, status ('pass'/'fail'), failures."""
    checks, targets = load_checks(rules_df)
    failures = rule_failures(tables, checks, day).withColumnRenamed("rule_id", "check_id")
    return failures.join(targets, "check_id").select(
        "rule_id",
        "target_table",
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
        "failures",
    )


def accepted_value_violations(
    tables: dict[str, DataFrame], rules_df: DataFrame, day: dt.date | None
) -> DataFrame:
    """(rule_id, value, rows): each non-NULL value in scope outside an
    accepted-values rule's list, with the rows holding it."""
    checks, targets = load_checks(rules_df.where("rule_kind = 'accepted_values'"))
    parts = []
    for rule in checks:
        table = tables[rule["target_table"]]
        c = _column(table, rule)
        if c is None:
            continue
        bad = table.where(_in_scope(rule, day) & c.isNotNull() & ~c.isin(_accepted(rule)))
        parts.append(
            bad.groupBy(c.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(int(rule["rule_id"])).cast("bigint").alias("rule_id"), "value", "rows"
            )
        )
    if not parts:
        spark = rules_df.sparkSession
        return spark.createDataFrame([], "rule_id bigint, value string, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumnRenamed("rule_id", "check_id").join(targets, "check_id")
    return out.select("rule_id", "value", "rows")


def unique_violations(table: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, occurrences): non-NULL values of the given
    columns that occur on more than one row, in one pass over the table."""
    stacked = table.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("_x")
    ).select("_x.column_name", "_x.value")
    return (
        stacked.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
