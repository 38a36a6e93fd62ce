"""Revenue by day and payment type."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, zeroifnull

from cabgrid.functions import ride
from cabgrid.functions.values import finite

FARE_COMPONENTS = ("fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount")
SUM_COLUMNS = {"fares": "fare_amount", "tips": "tip_amount", "totals": "total_amount"}
AMOUNT_TOLERANCE = 0.005


def has_total_mismatch() -> Column:
    """Check whether the total differs from the sum of its components; null unless all are finite."""
    expected_total = reduce(operator.add, map(finite, FARE_COMPONENTS))
    return F.abs(finite("total_amount") - expected_total) > AMOUNT_TOLERANCE


def revenue_rollup(rides: DataFrame) -> DataFrame:
    """Aggregate rides, revenue and mismatched totals by day and payment type, with all subtotals.

    Subtotals are computed from the detail rows, so each ride is aggregated once.
    """
    group_cols = ["dropoff_date", "payment"]
    details = (
        rides.filter(ride.has_valid_times())
        .groupBy(
            ride.dropoff_date().alias("dropoff_date"), ride.payment().alias("payment")
        )
        .agg(
            count("*").alias("rides"),
            *(
                F.sum(finite(amount)).alias(name)
                for name, amount in SUM_COLUMNS.items()
            ),
            count_if(has_total_mismatch()).alias("mismatches"),
        )
    )
    aggs = [
        zeroifnull(F.sum("rides")).alias("rides"),
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        zeroifnull(F.sum("mismatches")).alias("mismatches"),
    ]
    subtotals = details.groupingSets(
        [group_cols, group_cols[:1], group_cols[1:]], *group_cols
    ).agg(*aggs)
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    return subtotals.unionByName(details.agg(*aggs), allowMissingColumns=True)
