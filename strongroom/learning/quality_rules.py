"""Propose data quality rules by profiling past loads, and evaluate them on a new load.

There are four rule types. NOT_NULL: the column is populated. FORMAT: values match one of a few
patterns, such as ``A9`` for uppercase letters followed by digits. CODE_LIST: values belong to a
small set of codes. RANGE: a number, or the age of a date at ingestion, is within bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    datediff,
    explode,
    get,
    inline,
    isnull,
    lit,
    percentile_approx,
    regexp_replace,
    sort_array,
    sqrt,
    struct,
    when,
)

from strongroom.functions.cleaning import as_code
from strongroom.operators.joins import union_all
from strongroom.schema import (
    AMOUNT,
    DATE,
    ENTITIES,
    INTEGER,
    TIMESTAMP,
    Entity,
    EntityReader,
    TableSpec,
    string_columns,
)
from strongroom.session import checkpoint, counting

NOT_NULL = "NOT_NULL"
FORMAT = "FORMAT"
CODE_LIST = "CODE_LIST"
RANGE = "RANGE"
COLUMN_KEY = ("table_name", "column_name")
PROPOSED_RULES = TableSpec(
    "proposed_rules",
    {
        **string_columns(*COLUMN_KEY, "kind", "rule"),
        "allowed": "array<string>",
        **dict.fromkeys(("low", "high", "expected_rate"), "double"),
    },
    key=(*COLUMN_KEY, "kind"),
)

# Minimum sample size and maximum violation rate for a rule to be proposed.
MIN_VALUES = 50
MAX_VIOLATION_RATE = 0.05
# Minimum share and count of a column's values for a pattern or code to be allowed.
# This caps each allowlist at 200 entries regardless of the data.
MIN_CATEGORY_SHARE = 0.005
MIN_CATEGORY_COUNT = 5
# Fraction of values that a range excludes in each tail.
RANGE_TAIL = 0.005

# Each run of a character class is replaced with its symbol.
_SHAPE_SYMBOLS = ((r"\p{Lu}+", "A"), (r"[\p{L}\p{M}&&[^A]]+", "a"), (r"\p{Nd}+", "9"))


def extract_column_values(
    read_raw: EntityReader, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Unpivot raw tables to one row per column ``value``, with ``measure`` and ``unit`` for numbers and dates."""

    def unpivot_entity(entity: Entity) -> DataFrame:
        cells = []
        for name, field_type in entity.fields.items():
            unit, measure = None, lit(None)
            if field_type in (INTEGER, AMOUNT):
                unit = "value"
                measure = field_type.read(col(name))
            elif field_type in (DATE, TIMESTAMP):
                unit = "age in days"
                measure = datediff("ingest_date", field_type.read(col(name)))
            cell = (
                lit(name).alias("column_name"),
                col(name).alias("value"),
                measure.cast("double").alias("measure"),
            )
            cells.append(struct(*cell, lit(unit).cast("string").alias("unit")))
        return read_raw(entity).select(entity.label(), inline(array(*cells)))

    return union_all(map(unpivot_entity, entities))


def propose_rules(values: DataFrame) -> DataFrame:
    """Infer rules from ``values``, each with its observed violation rate."""
    bounds = percentile_approx(
        "measure", [RANGE_TAIL, 1 - RANGE_TAIL], accuracy=int(10 / RANGE_TAIL)
    )
    profiles = checkpoint(
        values.groupBy(*COLUMN_KEY, "unit").agg(
            count("*").alias("rows"),
            count("value").alias("filled"),
            count("measure").alias("measured"),
            get(bounds, 0).alias("low"),
            get(bounds, 1).alias("high"),
        )
    ).filter(col("filled") >= MIN_VALUES)

    def build_rules(
        df: DataFrame, kind: Column, text: Column, rate: Column, *param_cols: str
    ) -> DataFrame:
        return df.select(
            *COLUMN_KEY,
            kind.alias("kind"),
            text.alias("rule"),
            rate.alias("expected_rate"),
            *param_cols,
        )

    entries = explode(
        create_map(
            lit(FORMAT),
            _value_shape(),
            lit(CODE_LIST),
            when(isnull("unit"), _value_as_code()),
        )
    )
    # Values repeat often, so pre-aggregate before computing their patterns and codes.
    counts = (
        values.groupBy(*COLUMN_KEY, "unit", "value")
        .count()
        .select(*COLUMN_KEY, "count", entries.alias("kind", "entry"))
        .dropna()
        .groupBy(*COLUMN_KEY, "kind", "entry")
        .agg(F.sum("count").alias("count"))
    )
    allowlists = (
        # Safe to broadcast: one row per declared column.
        counts.join(broadcast(profiles), list(COLUMN_KEY))
        .filter(
            (col("count") >= MIN_CATEGORY_COUNT)
            & (col("count") >= col("filled") * MIN_CATEGORY_SHARE)
        )
        .groupBy(*COLUMN_KEY, "kind", "filled")
        .agg(
            sort_array(collect_list("entry")).alias("allowed"),
            F.sum("count").alias("covered"),
        )
    )
    with counting(values.sparkSession, profiles.agg(F.sum("filled")).first()[0] or 0):
        allowlists = checkpoint(allowlists)
    subject = when(col("kind") == FORMAT, "shape").otherwise("code")
    allowlist_text = concat(subject, lit(" is one of: "), array_join("allowed", " | "))
    range_text = concat_ws(" ", "unit", lit("is between"), "low", lit("and"), "high")
    candidates = [
        build_rules(
            profiles, lit(NOT_NULL), lit("is not null"), 1 - col("filled") / col("rows")
        ),
        build_rules(
            allowlists,
            col("kind"),
            allowlist_text,
            1 - col("covered") / col("filled"),
            "allowed",
        ),
        build_rules(
            profiles.filter(col("measured") >= MIN_VALUES),
            lit(RANGE),
            range_text,
            lit(2 * RANGE_TAIL),
            "low",
            "high",
        ),
    ]
    return union_all(candidates).filter(col("expected_rate") <= MAX_VIOLATION_RATE)


def evaluate_rules(rules: DataFrame, values: DataFrame) -> DataFrame:
    """Evaluate each rule on new ``values`` as HOLDS, BROKEN, or UNTESTED if it applies to none of them.

    To allow for sampling noise, a rule is broken only if its violations exceed the expected count
    by more than three standard deviations plus two.
    """
    kind = col("kind")
    violated = (
        when(kind == NOT_NULL, isnull("value"))
        .when(kind == FORMAT, ~array_contains("allowed", _value_shape()))
        .when(kind == CODE_LIST, ~array_contains("allowed", _value_as_code()))
        .otherwise(~col("measure").between(col("low"), col("high")))
    )
    # Safe to broadcast: at most four rules per declared column.
    checks = values.join(broadcast(rules), list(COLUMN_KEY)).select(
        *COLUMN_KEY, "kind", violated.alias("violated")
    )
    counts = checks.groupBy(*COLUMN_KEY, "kind").agg(
        count("violated").alias("checked_values"),
        count_if("violated").alias("violations"),
    )
    expected = col("checked_values") * col("expected_rate")
    outcome = (
        when(col("checked_values") == 0, "UNTESTED")
        .when(col("violations") > expected + 3 * sqrt(expected) + 2, "BROKEN")
        .otherwise("HOLDS")
    )
    rule_stats = rules.join(counts, [*COLUMN_KEY, "kind"], "left").fillna(
        {"checked_values": 0, "violations": 0}
    )
    return rule_stats.select(
        *COLUMN_KEY,
        "kind",
        "rule",
        "expected_rate",
        "checked_values",
        "violations",
        outcome.alias("outcome"),
    )


def _value_shape() -> Column:
    shape = col("value")
    for regex, symbol in _SHAPE_SYMBOLS:
        shape = regexp_replace(shape, regex, symbol)
    return shape


def _value_as_code() -> Column:
    return as_code(col("value"))
