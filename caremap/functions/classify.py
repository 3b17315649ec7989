"""Ordered keyword classifiers compiled to one native CASE expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremap import rules as R
from caremap.functions.text import fold_text


def keyword_classifier(text: Column, rules: R.Rules,
                       fallback: str = R.FALLBACK_GROUP) -> Column:
    """First group whose keyword is a plain substring of ``text``.

    Keywords are literal (dots are dots, no word boundaries). A null text or
    no match gives ``fallback``.
    """
    expr = None
    for label, keywords in rules:
        cond = None
        for kw in keywords:
            hit = text.contains(F.lit(kw))
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(fallback)
    return F.coalesce(expr.otherwise(F.lit(fallback)), F.lit(fallback))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_activity(c: Column | str, rules: R.Rules = R.ACTIVITY_RULES) -> Column:
    """Care-activity group of a label, matched on its lower-cased text."""
    return keyword_classifier(F.lower(_col(c)), rules)


def classify_equipment(c: Column | str, rules: R.Rules = R.EQUIPMENT_RULES) -> Column:
    """Equipment group of a label, matched on its folded text.

    For a column of already folded text use ``keyword_classifier`` directly;
    ``classify_folded`` does that in two projections so the fold is
    evaluated once per row rather than once per keyword.
    """
    return keyword_classifier(fold_text(_col(c)), rules)


def classify_folded(df: DataFrame, label: str, target: str,
                    rules: R.Rules = R.EQUIPMENT_RULES) -> DataFrame:
    """``df`` with ``target`` = group of the folded ``label`` column."""
    tmp = f"_{target}_folded"
    return (df.withColumn(tmp, fold_text(F.col(label)))
            .withColumn(target, keyword_classifier(F.col(tmp), rules)).drop(tmp))


def classify_facility(c: Column | str, rules: R.Rules = R.FACILITY_RULES) -> Column:
    """Facility group of a category label, matched on its lower-cased text."""
    return keyword_classifier(F.lower(_col(c)), rules)


def classify_activity_legacy(c: Column | str) -> Column:
    """Care-activity group under the earlier rule set."""
    return classify_activity(c, R.LEGACY_ACTIVITY_RULES)


def classify_equipment_legacy(c: Column | str) -> Column:
    """Equipment group under the earlier rule set."""
    return classify_equipment(c, R.LEGACY_EQUIPMENT_RULES)
