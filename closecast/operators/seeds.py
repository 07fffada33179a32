"""Map each seed to an ordered triple of distinct lag indices."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.formulas import INPUT_LAGS
from closecast.functions.names import lag_names
from closecast.operators.partitioning import repartition_by_cores
from closecast.settings import LAG_COUNT, SEED_COUNT


def draw_triple(seed: int) -> list[int]:
    """Return the first three distinct lag indices drawn from the seeded random generator.

    Only ``random()`` is used, because its sequence is stable across Python versions.
    ``sample`` has changed between versions, which would map saved features to different lags.
    """
    uniform = random.Random(seed).random
    lags: list[int] = []
    while len(lags) < len(INPUT_LAGS):
        lag = int(LAG_COUNT * uniform())
        if lag not in lags:
            lags.append(lag)
    return lags


@cache
def generate_all_triples() -> np.ndarray:
    """Return the lag triples for all seeds as a cached 150 KB array."""
    return np.array([draw_triple(seed) for seed in range(SEED_COUNT)], dtype=np.uint8)


def with_triples(df: DataFrame) -> DataFrame:
    """Add the three lag indices for each row's ``seed``, or nulls if the seed is null."""
    # A single row of arrays adds much less query planning overhead than one row per seed.
    arrow_table = pa.table(
        {
            name: [lags]
            for name, lags in zip(INPUT_LAGS, np.int32(generate_all_triples().T))
        }
    )
    triples = (
        df.sparkSession.createDataFrame(arrow_table)
        .select(F.posexplode(F.arrays_zip(*INPUT_LAGS)).alias("seed", "lags"))
        .select("seed", "lags.*")
    )
    return df.join(F.broadcast(triples), "seed", "left")


def input_names() -> list[Column]:
    """Return the three input lag names. Requires the triple columns and ``lag_names``."""
    return [F.col("lag_names")[F.col(lag)] for lag in INPUT_LAGS]


def inputs_text() -> Column:
    """Concatenate the three input lag names into the string column ``inputs``."""
    return F.concat_ws(" + ", *input_names()).alias("inputs")


def build_named_triples(portfolios: DataFrame, key: str) -> DataFrame:
    """Return one row per portfolio and seed, with its lag indices and portfolio-specific names."""
    seeds = F.explode(F.sequence(F.lit(0), F.lit(SEED_COUNT - 1))).alias("seed")
    portfolio_seeds = (
        repartition_by_cores(portfolios, key)
        .select(key, lag_names())
        .select("*", seeds)
    )
    return with_triples(portfolio_seeds).select(key, "seed", *INPUT_LAGS, inputs_text())
