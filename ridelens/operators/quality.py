"""Profiling, validity rules, cleaning accounting and duplicate handling.

Every report here is one aggregate over one scan: the counts that describe a
table are computed together, never by re-reading it once per number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.numeric import percent
from ridelens.functions.trips import (
    PICKUP,
    ROWS_AFTER,
    ROWS_BEFORE,
    all_rules_pass,
    cleaning_rules,
    pickup_month,
)


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column in schema order: position (from 1), column, type and the row count.

    The count is taken once; an empty table still lists its columns with rows 0.
    """
    entries = F.array(*[
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"),
        )
        for i, f in enumerate(df.schema.fields, start=1)
    ])
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.inline(entries), F.col("rows"))


def null_count_columns(df: DataFrame, by: Sequence[str] = ()) -> tuple[list[str], list[Column]]:
    """The profiled column names and one ``count_if(isNull)`` aggregate per column."""
    names = [c for c in df.columns if c not in by]
    return names, [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null{i}") for i, c in enumerate(names)]


def null_counts_from_totals(totals: DataFrame, names: list[str], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the per-column totals of :func:`null_count_columns` to (column, nulls) rows."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_null{i}").alias("nulls")) for i, c in enumerate(names)
    ])
    return totals.select(*by, F.inline(entries))


def null_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """NULLs per column, one row per column in schema order; NaN is not NULL.

    One pass: a ``count_if`` per column in a single aggregate, then unpivoted.
    ``by`` names grouping columns that lead the result and are not profiled.
    """
    names, aggs = null_count_columns(df, by)
    return null_counts_from_totals(df.groupBy(*by).agg(*aggs), names, by)


def clean(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Rows for which every rule is TRUE; FALSE or NULL drops the row.

    The rules are applied as one plain conjunction so that Parquet pushes them
    into the scan.
    """
    return df.filter(all_rules_pass(rules))


def _alive_flags(rules: list[tuple[str, Column]]) -> list[Column]:
    """alive[k]: every rule before k was TRUE (NULL counts as not passed)."""
    alive = [F.lit(True)]
    for _, pred in rules[:-1]:
        alive.append(alive[-1] & F.coalesce(pred, F.lit(False)))
    return alive


def cleaning_count_columns(rules: list[tuple[str, Column]] | None = None) -> list[Column]:
    """The conditional counts behind :func:`cleaning_report`, as aggregate columns."""
    rules = cleaning_rules() if rules is None else rules
    alive = _alive_flags(rules)
    aggs = [F.count(F.lit(1)).alias("_before")]
    for k, ((_, pred), a) in enumerate(zip(rules, alive), start=1):
        aggs.append(F.count_if(a & ~pred).alias(f"_false{k}"))
        aggs.append(F.count_if(a & pred.isNull()).alias(f"_null_rule{k}"))
    aggs.append(F.count_if(F.coalesce(all_rules_pass(rules), F.lit(False))).alias("_after"))
    return aggs


def cleaning_report_from_totals(totals: DataFrame, rules: list[tuple[str, Column]] | None = None,
                                by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the totals of :func:`cleaning_count_columns` to the six report rows."""
    rules = cleaning_rules() if rules is None else rules

    def step(no: int, label: str, rows: Column, nulls: Column) -> Column:
        return F.struct(F.lit(no).cast("int").alias("step_no"), F.lit(label).alias("step"),
                        rows.alias("rows"), nulls.alias("null_rows"))

    zero = F.lit(0).cast("bigint")
    steps = [step(0, ROWS_BEFORE, F.col("_before"), zero)]
    steps += [step(k, label, F.col(f"_false{k}"), F.col(f"_null_rule{k}"))
              for k, (label, _) in enumerate(rules, start=1)]
    steps.append(step(len(rules) + 1, ROWS_AFTER, F.col("_after"), zero))
    return totals.select(*by, F.inline(F.array(*steps)))


def cleaning_report(df: DataFrame, rules: list[tuple[str, Column]] | None = None,
                    by: Sequence[str] = ()) -> DataFrame:
    """Account for every dropped row, rule by rule, in one scan.

    Six rows for four rules: step 0 is all rows, step k counts rows alive at
    rule k (all earlier rules TRUE) whose rule is FALSE (``rows``) or NULL
    (``null_rows``), and the last step counts rows passing every rule. The
    counts reconcile: before minus all rule counts equals after.
    """
    totals = df.groupBy(*by).agg(*cleaning_count_columns(rules))
    return cleaning_report_from_totals(totals, rules, by)


def cleaning_summary(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Rows before and after cleaning, rows removed and their share of the input (1 decimal)."""
    passed = F.coalesce(all_rules_pass(rules), F.lit(False))
    totals = df.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(passed).alias("rows_after"))
    removed = F.col("rows_before") - F.col("rows_after")
    return totals.select(
        "rows_before", "rows_after", removed.alias("rows_removed"),
        percent(removed, F.col("rows_before"), scale=1).alias("removed_pct"),
    )


def tag_failed_rule(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Add ``failed_rule`` (first rule not TRUE, NULL when all pass) and ``failed_on_null``.

    ``failed_on_null`` is TRUE when that rule's value was NULL, FALSE when it was FALSE.
    """
    rules = cleaning_rules() if rules is None else rules
    rule_no = None
    on_null = None
    for k, (_, pred) in enumerate(rules, start=1):
        failed = ~F.coalesce(pred, F.lit(False))
        rule_no = F.when(failed, F.lit(k)) if rule_no is None else rule_no.when(failed, F.lit(k))
        on_null = F.when(failed, pred.isNull()) if on_null is None else on_null.when(failed, pred.isNull())
    return df.withColumns({
        "failed_rule": rule_no.otherwise(F.lit(None)).cast("int"),
        "failed_on_null": on_null.otherwise(F.lit(None).cast("boolean")),
    })


def duplicate_rows(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Each distinct record occurring more than once, with its number of copies.

    Records are equal when every column is equal, NULL with NULL and NaN with NaN.
    Partial aggregation collapses copies inside each input partition before the
    shuffle, so a record repeated millions of times moves one row per partition.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies_col))
            .filter(F.col(copies_col) > 1))


def deduplicate(df: DataFrame) -> DataFrame:
    """Each distinct record once (map-side combined like :func:`duplicate_rows`)."""
    return df.dropDuplicates()


def out_of_period_by_month(df: DataFrame, start: str, end: str, ts: str = PICKUP) -> DataFrame:
    """Rows whose timestamp is NULL, before ``start`` or at/after ``end``, counted per 'YYYY-MM'."""
    t = F.col(ts)
    outside = t.isNull() | (t < F.lit(start).cast("timestamp_ntz")) | (t >= F.lit(end).cast("timestamp_ntz"))
    return (df.filter(outside)
            .groupBy(pickup_month(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("trips")))
