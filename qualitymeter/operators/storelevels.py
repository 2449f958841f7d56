"""How expensive stores are for the same products, although each was seen with its own selection.

The logarithm of a price is modelled as a product's part plus a store's part, and both are
fitted by least squares. Products drop out by hand: whatever the stores' parts are, the best
part of a product is the mean of what they leave of its prices. What remains is one equation
per store. They are solved by conjugate gradients, where each round is two aggregations over
the (store, product) pairs and the driver only sees two sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymeter.operators.pricehistory import clean_prices
from qualitymeter.operators.pricequality import PRICE, PRICES, PRODUCT, STORE
from qualitymeter.session import reusable
from qualitymeter.tables import read_table

# Mean error of a store's equation, in units of ln(price), at which the solution is taken.
TOLERANCE = 1e-12
MAX_ROUNDS = 2000


def store_groups(cells: DataFrame) -> DataFrame:
    """``lojaDescricao`` and ``storeGroup``: the lowest store that a chain of shared products links to it.

    Each round hands the lowest label on through shared products, then takes the label's
    own label, so that long chains need few rounds.
    """
    labels = reusable(cells.select(STORE, F.col(STORE).alias("label")).distinct())
    while True:
        shared = cells.join(labels, STORE).groupBy(PRODUCT).agg(F.min("label").alias("label"))
        near = cells.join(shared, PRODUCT).groupBy(STORE).agg(F.min("label").alias("near"))
        further = near.select(F.col(STORE).alias("near"), F.col("near").alias("label_of_near"))
        found = reusable(labels.join(near, STORE).join(further, "near")
                         .select(STORE, F.col("label_of_near").alias("label"), (F.col("label") != F.col("label_of_near")).alias("moved")))
        labels = found.select(STORE, "label")
        if found.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "storeGroup")


def _beyond_products(cells: DataFrame, value: Column) -> DataFrame:
    """Per store, the sum of ``value`` over its cells that the products' means leave."""
    valued = cells.select(STORE, PRODUCT, "rows", value.alias("value"))
    means = valued.groupBy(PRODUCT).agg((F.sum("value") / F.sum("rows")).alias("mean"))
    return (valued.join(means, PRODUCT).groupBy(STORE)
            .agg(F.sum(F.col("value") - F.col("rows") * F.col("mean")).alias("beyond")))


def _store_parts(cells: DataFrame) -> DataFrame:
    """The stores' parts of ln(price) in column ``part``, up to a constant per group of stores."""
    weights = cells.groupBy(STORE).agg(F.sum("rows").alias("weight"))
    rest = F.col("rest")
    state = reusable(_beyond_products(cells, F.col("logs")).withColumnRenamed("beyond", "rest").join(weights, STORE)
                     .select(STORE, "weight", F.lit(0.0).alias("part"), "rest", (rest / F.col("weight")).alias("step")))
    error = F.sum(rest * rest / F.col("weight"))
    left, rows = state.agg(error, F.sum("weight")).first()
    for _ in range(MAX_ROUNDS):
        if not rows or left <= TOLERANCE ** 2 * rows:
            return state.select(STORE, "part")
        pushed = _beyond_products(cells.join(state.select(STORE, "step"), STORE), F.col("rows") * F.col("step"))
        tried = reusable(state.join(pushed, STORE))
        length = left / tried.agg(F.sum(F.col("step") * F.col("beyond"))).first()[0]
        moved = tried.select(STORE, "weight", (F.col("part") + length * F.col("step")).alias("part"),
                             (rest - length * F.col("beyond")).alias("rest"), "step")
        before, left = left, moved.agg(error).first()[0]
        state = moved.withColumn("step", rest / F.col("weight") + left / before * F.col("step"))
    raise RuntimeError(f"store levels did not settle in {MAX_ROUNDS} rounds")


def store_price_levels(clean: DataFrame) -> DataFrame:
    """Price level per store of the clean price table: 100 is the mean of its group of stores.

    Only stores that shared products link, directly or through others, can be compared;
    they share a ``storeGroup``. Prices of 0 take no part.
    """
    cells = reusable(clean.where(F.col(PRICE) > 0).groupBy(STORE, PRODUCT)
                     .agg(F.count("*").alias("rows"), F.sum(F.log(PRICE)).alias("logs")))
    parts = reusable(_store_parts(cells).join(store_groups(cells), STORE))
    means = parts.groupBy("storeGroup").agg(F.avg("part").alias("mean"))
    products = cells.groupBy(STORE).agg(F.count("*").alias("products"))
    return (parts.join(means, "storeGroup").join(products, STORE)
            .select(STORE, "storeGroup", "products", (100 * F.exp(F.col("part") - F.col("mean"))).alias("priceLevel")))


def store_price_level_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_price_levels(clean_prices(read_table(spark, tables_dir, PRICES)))
