"""Data-quality rules and reports.

A rule names one figure to observe on a layer and the condition that makes it
pass.  ``quality_report`` evaluates all rules of a layer in one fused aggregate
(per group when ``by`` is given), then combines layers for cross-layer rules.
Failures are reported as rows, never raised; a rule on a missing column
observes 0 and fails.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.functions.columns import col_of
from trendline.operators.reshape import to_rows



@dataclass(frozen=True)
class Rule:
    kind: str
    column: str | None = None
    threshold: int = 0
    low: float | None = None
    high: float | None = None
    other: str | None = None
    name: str | None = None

    def check_name(self, layer: str) -> str:
        if self.name:
            return self.name
        if self.kind == "row_count":
            return f"{layer}_rows_nonzero" if self.threshold == 0 else f"{layer}_rows_over_{self.threshold}"
        if self.kind == "has_column":
            return f"{layer}_has_{self.column}"
        if self.kind == "not_null":
            return f"{layer}_{self.column}_no_nulls"
        if self.kind == "between":
            return f"{layer}_{self.column}_in_range"
        if self.kind == "count_matches":
            return f"{layer}_matches_{self.other}"
        if self.kind == "unique_rows":
            return f"{layer}_no_duplicates"
        if self.kind == "unique_key":
            return f"{layer}_{self.column}_unique"
        if self.kind == "positive":
            return f"{layer}_{self.column}_positive"
        raise ValueError(self.kind)


def check_row_count(above: int = 0, name: str | None = None) -> Rule:
    """Row count strictly above ``above``."""
    return Rule("row_count", threshold=above, name=name)


def check_has_column(col: str, name: str | None = None) -> Rule:
    """The column exists (case-sensitive); observed 1 or 0, no scan."""
    return Rule("has_column", column=col, name=name)


def check_not_null(col: str, name: str | None = None) -> Rule:
    """Count of nulls (and NaN) in the column; passes at 0."""
    return Rule("not_null", column=col, name=name)


def check_between(col: str, low: float, high: float, name: str | None = None) -> Rule:
    """Count of values outside ``[low, high]``, nulls not counted; passes at 0."""
    return Rule("between", column=col, low=low, high=high, name=name)


def check_count_matches(other: str, name: str | None = None) -> Rule:
    """Row count of this layer; passes when equal to layer ``other``'s."""
    return Rule("count_matches", other=other, name=name)


def check_unique_rows(name: str | None = None) -> Rule:
    """Rows minus distinct rows; passes at 0."""
    return Rule("unique_rows", name=name)


def check_unique_key(col: str, name: str | None = None) -> Rule:
    """Rows minus distinct values of ``col``; passes at 0."""
    return Rule("unique_key", column=col, name=name)


def check_positive(col: str, name: str | None = None) -> Rule:
    """Count of values at or below 0, nulls not counted; passes at 0."""
    return Rule("positive", column=col, name=name)


def _stat(df: DataFrame, rule: Rule) -> Column | None:
    """Aggregate expression observing the rule on ``df``; None for static rules."""
    cols = set(df.columns)
    if rule.kind in ("row_count", "count_matches"):
        return F.count(F.lit(1))
    if rule.kind == "has_column":
        return None
    if rule.kind == "unique_rows":
        return F.count(F.lit(1)) - F.count_distinct(F.struct(*[col_of(c) for c in df.columns]))
    if rule.column not in cols:
        return None
    c = col_of(rule.column)
    if rule.kind == "not_null":
        is_float = dict(df.dtypes)[rule.column] in ("float", "double")
        return F.count_if(c.isNull() | F.isnan(c)) if is_float else F.count_if(c.isNull())
    if rule.kind == "between":
        return F.count_if((c < F.lit(rule.low)) | (c > F.lit(rule.high)))
    if rule.kind == "positive":
        return F.count_if(c <= F.lit(0))
    if rule.kind == "unique_key":
        return F.count(F.lit(1)) - F.count_distinct(c)
    raise ValueError(rule.kind)


def _in_small_parts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``df``, dealt anew if a rule counts distinct values.

    A task remembers every distinct value of its part before the exchange.  A part of a file can hold very
    many; those of a rebalance are small whatever the input, and adaptive execution splits crowded ones.
    """
    keys = [r.column for r in rules if r.kind == "unique_key" and r.column in df.columns]
    if not keys and any(r.kind == "unique_rows" for r in rules):
        keys = df.columns
    return df.hint("rebalance", *[col_of(c) for c in keys]) if keys else df


def _static(df: DataFrame, rule: Rule) -> int:
    if rule.kind == "has_column":
        return int(rule.column in df.columns)
    return 0  # a rule on a missing column observes 0


def _passes(rule: Rule, observed: Column, counts: Mapping[str, Column], present: bool) -> Column:
    if rule.kind == "row_count":
        return observed > F.lit(rule.threshold)
    if rule.kind == "has_column":
        return observed == F.lit(1)
    if rule.kind == "count_matches":
        return observed == counts[rule.other]
    if not present:
        return F.lit(False)
    return observed == F.lit(0)


def quality_report(layers: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]],
                   by: Sequence[str] = (), domain: DataFrame | None = None) -> DataFrame:
    """Evaluate ``rules[layer]`` on each layer into ``(by..., layer, check_name,
    observed, passed)`` rows, one per rule (and group).

    With ``by``, every layer is aggregated per group; ``domain`` (a table of
    ``by`` keys) lists the groups that must be reported even without rows, whose
    figures are then 0.
    """
    by = list(by)
    missing = {r.other for rs in rules.values() for r in rs if r.kind == "count_matches"} - set(rules)
    if missing:
        raise ValueError(f"rules compare with layers that have no rules: {sorted(missing)}")
    # Each layer's figures come from one aggregate over that layer (per group).
    # They are reshaped into (slot, value) rows, stacked across layers and
    # folded back into one row per group, so a rule can compare layers.
    long_parts = []
    slot = {}
    for layer, layer_rules in rules.items():
        df = layers[layer]
        aggs = []
        for i, rule in enumerate(layer_rules):
            stat = _stat(df, rule)
            if stat is not None:
                key = f"s_{len(slot)}"
                slot[(layer, i)] = key
                aggs.append(stat.cast("long").alias(key))
        if _count_needed(rules, layer) and (layer, "count") not in slot:
            key = f"s_{len(slot)}"
            slot[(layer, "count")] = key
            aggs.append(F.count(F.lit(1)).cast("long").alias(key))
        if not aggs:
            continue
        dealt = _in_small_parts(df, layer_rules)
        grouped = dealt.groupBy(*[col_of(b) for b in by]).agg(*aggs) if by else dealt.agg(*aggs)
        stat_cols = [c for c in grouped.columns if c.startswith("s_")]
        long_parts.append(to_rows(grouped, by, [{"slot": F.lit(k), "v": F.col(k)} for k in stat_cols]))
    keys = sorted(set(slot.values()))
    if long_parts:
        stats = long_parts[0]
        for p in long_parts[1:]:
            stats = stats.unionByName(p)
        wide_aggs = [F.max(F.when(F.col("slot") == F.lit(k), F.col("v"))).alias(k) for k in keys]
        wide = stats.groupBy(*by).agg(*wide_aggs) if by else stats.agg(*wide_aggs)
    else:  # only column-presence rules: nothing to scan
        first = next(iter(layers.values()))
        wide = (first.select(*by).distinct() if by else first.sparkSession.range(1).select())
    if domain is not None and by:
        wide = domain.select(*by).join(wide, by, "left")
    value = {k: F.coalesce(F.col(k), F.lit(0)).cast("long") for k in keys}

    counts = {}
    for layer, layer_rules in rules.items():
        if (layer, "count") in slot:
            counts[layer] = value[slot[(layer, "count")]]
        for i, rule in enumerate(layer_rules):
            if rule.kind in ("row_count", "count_matches") and (layer, i) in slot:
                counts.setdefault(layer, value[slot[(layer, i)]])

    rows = []
    for layer, layer_rules in rules.items():
        df = layers[layer]
        for i, rule in enumerate(layer_rules):
            present = (layer, i) in slot or rule.kind == "has_column"
            observed = value[slot[(layer, i)]] if (layer, i) in slot else F.lit(_static(df, rule)).cast("long")
            rows.append({
                "layer": F.lit(layer),
                "check_name": F.lit(rule.check_name(layer)),
                "observed": observed,
                "passed": _passes(rule, observed, counts, present),
            })
    return to_rows(wide, by, rows)


def _count_needed(rules: Mapping[str, Sequence[Rule]], layer: str) -> bool:
    """Whether another layer compares its row count with ``layer``'s."""
    return any(r.kind == "count_matches" and r.other == layer
               for rs in rules.values() for r in rs)


def quality_summary(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Scorecard per group: checks run, passed, failed, ``'P/T'`` and the failed
    check names sorted by character code (empty when all pass)."""
    by = list(by)
    aggs = [
        F.count(F.lit(1)).cast("int").alias("total_checks"),
        F.count_if(F.col("passed")).cast("int").alias("passed_checks"),
        F.count_if(~F.col("passed")).cast("int").alias("failed_checks"),
        F.sort_array(F.collect_list(F.when(~F.col("passed"), F.col("check_name"))))
        .alias("failed_names"),
    ]
    out = report.groupBy(*by).agg(*aggs) if by else report.agg(*aggs)
    return out.select(
        *by, "total_checks", "passed_checks", "failed_checks",
        F.concat(F.col("passed_checks").cast("string"), F.lit("/"),
                 F.col("total_checks").cast("string")).alias("score"),
        "failed_names",
    )


# The fifteen checks of the daily refresh, by layer.
REFRESH_RULES: dict[str, list[Rule]] = {
    "raw": [
        check_row_count(0),
        check_row_count(50),
        check_has_column("SEO"),
        check_has_column("week"),
        check_not_null("SEO"),
    ],
    "silver": [
        check_row_count(0),
        check_has_column("day_of_week"),
        check_has_column("top_keyword"),
        check_has_column("total_interest"),
        check_not_null("SEO"),
        check_between("SEO", 0, 100),
    ],
    "gold": [
        check_row_count(0),
        check_count_matches("silver"),
        check_unique_rows(),
        check_positive("total_interest"),
    ],
}

# The checks applied to the raw search log.
EVENT_LOG_RULES: dict[str, list[Rule]] = {
    "events": [
        check_row_count(0),
        check_has_column("term"),
        check_not_null("term"),
        check_unique_rows(name="events_no_duplicate_rows"),
        check_unique_key("event_id"),
    ],
}
