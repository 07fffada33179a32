"""Resolve the feature names in a manifest to the recipes that compute them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.functions.formulas import INPUT_LAGS, PLAIN_LAG, RECIPE_FIELDS
from closecast.functions.names import lag_number, parse_derived_name, slot_symbols
from closecast.operators.portfolios import get_accepted_portfolios, with_lag_names
from closecast.operators.seeds import input_names, with_triples
from closecast.settings import LABEL_NAME, LAG_DEPTH, MEASURES, PORTFOLIO


def resolve_manifests(
    manifests: DataFrame, portfolios: DataFrame, key: str = PORTFOLIO
) -> DataFrame:
    """Add ``kind``, ``seed`` and the recipe fields to each manifest entry.

    Names must match exactly and in full. The kind is ``label``, ``lag``, ``derived`` or, for
    anything else, ``unknown``. Labels and unknown names have a null formula.
    """
    feature = F.col("feature")
    formula, seed = parse_derived_name(feature)
    parsed = with_triples(manifests.withColumns({"formula": formula, "seed": seed}))
    entries = with_lag_names(parsed, portfolios, key).withColumn(
        "lag_no",
        F.when(F.col("seed").isNull(), lag_number(F.col("lag_names"), feature)),
    )
    is_lag = F.col("lag_no").isNotNull()
    kind = (
        F.when(feature == LABEL_NAME, "label")
        .when(is_lag, "lag")
        .when(F.col("seed").isNotNull(), "derived")
        .otherwise("unknown")
    )
    return entries.withColumns(
        {
            "kind": kind,
            "formula": F.when(is_lag, PLAIN_LAG).otherwise(F.col("formula")),
            "a_lag": F.coalesce("lag_no", "a_lag"),
        }
    ).select(key, "ordinal", "feature", "kind", "seed", *RECIPE_FIELDS, "lag_names")


def without_label(manifests: DataFrame) -> DataFrame:
    """Filter out label entries, keeping only features."""
    return manifests.filter(F.col("feature") != LABEL_NAME)


def collect_feature_lists(manifests: DataFrame) -> DataFrame:
    """Aggregate each manifest into one row with its ordered ``feature_names``, excluding the label.

    For resolved entries, also collect ``ordinals`` and ``recipes`` in the same order. Each array
    has the same length as the feature array of a model table row.
    """
    fields = {"ordinals": F.col("ordinal"), "feature_names": F.col("feature")}
    if "formula" in manifests.columns:
        fields["recipes"] = F.struct(*RECIPE_FIELDS)
    entry = F.struct(*(column.alias(name) for name, column in fields.items()))
    entries = F.sort_array(
        F.collect_list(F.when(F.col("feature") != LABEL_NAME, entry))
    )
    return (
        manifests.groupBy(PORTFOLIO)
        .agg(entries.alias("entries"))
        .select(PORTFOLIO, *(f"entries.{name}" for name in fields))
    )


def build_lineage(entries: DataFrame) -> DataFrame:
    """Build lineage for resolved entries, with formula, seed and input lags for derived ones."""
    is_derived = F.col("kind") == "derived"
    lineage_cols = {"formula": F.col("formula"), "seed": F.col("seed")}
    lineage_cols.update(zip(("input_a", "input_b", "input_c"), input_names()))
    return entries.select(
        PORTFOLIO,
        "ordinal",
        "feature",
        "kind",
        *(
            F.when(is_derived, column).alias(name)
            for name, column in lineage_cols.items()
        ),
    )


def count_dependencies(entries: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Count the portfolios, lags and derived features that use each symbol's measures."""
    kind, series = F.col("kind"), F.col("series")
    input_series = F.array(
        *(F.floor(F.col(lag) / LAG_DEPTH).cast("int") for lag in INPUT_LAGS)
    )
    per_portfolio = (
        entries.select(
            PORTFOLIO, kind, F.explode(F.array_distinct(input_series)).alias("series")
        )
        .filter(series.isNotNull())
        .groupBy(PORTFOLIO, "series")
        .agg(
            F.count_if(kind == "lag").alias("lags"),
            F.count_if(kind == "derived").alias("derived"),
        )
    )
    symbol = slot_symbols()[F.floor(series / len(MEASURES)).cast("int")]
    measure = F.lit(list(MEASURES))[series % len(MEASURES)]
    return (
        per_portfolio.join(get_accepted_portfolios(portfolios), PORTFOLIO)
        .groupBy(symbol.alias("symbol"), measure.alias("measure"))
        .agg(
            F.count("*").alias("portfolio_count"),
            F.sum("lags").alias("lag_count"),
            F.sum("derived").alias("derived_count"),
        )
    )
