"""How far the rates of a creative can be trusted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each rate with the counter above and the one below the line.
RATES = {"ctr": ("click", "impression"), "win_rate": ("win", "bid"), "conversion_rate": ("conversion", "click")}


def rate_intervals(metrics: DataFrame, draws: int = 4000) -> DataFrame:
    """The 95 % bootstrap interval of each creative's rates, from its counters.

    In the bootstrap every envelope counts a random number of times, from a Poisson distribution of mean 1.
    Such weights of n envelopes add up to a Poisson number of mean n, so counters are drawn as a whole,
    ``draws`` times, and a creative costs the same however many envelopes it has.  The draws
    depend on nothing but the creative's id and the rate: other partitions or a rerun give the same interval.
    """
    counters = F.array(*(F.struct(F.lit(rate).alias("rate"), F.col(above).alias("above"), F.col(below).alias("below"))
                         for rate, (above, below) in RATES.items()))
    rates = metrics.select("ccrid", F.explode(counters).alias("r")).select("ccrid", "r.*").where("below > 0") \
        .withColumn("seed", F.xxhash64("ccrid", "rate"))

    def interval(above: int, below: int, seed: int) -> tuple[float, float]:
        random = np.random.default_rng(seed % 2**64)
        hits, tries = random.poisson(above, draws), random.poisson(below, draws)
        low, high = np.quantile(hits[tries > 0] / tries[tries > 0], (0.025, 0.975), method="inverted_cdf")
        return low, high

    def intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            bounds = [interval(*map(int, row)) for row in zip(rows["above"], rows["below"], rows["seed"])]
            yield pd.DataFrame({"ccrid": rows["ccrid"], "rate": rows["rate"], "value": rows["above"] / rows["below"],
                                "low": [low for low, _ in bounds], "high": [high for _, high in bounds]})

    return rates.mapInPandas(intervals, "ccrid STRING, rate STRING, value DOUBLE, low DOUBLE, high DOUBLE")
