"""Level-wise (Apriori) frequent itemset mining."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelog.functions.measures import row_count, sum_columns
from gatelog.operators.lookup import join_lookup
from gatelog.session import materialize

_ITEMSET_KEY = ["prefix", "item"]


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return the sorted `items` and `baskets` count of itemsets in at least `min_support` baskets.

    `basket_items` must have distinct rows of `basket` and `item`. An itemset is represented as a
    sorted prefix and a last item. A candidate is counted only in baskets that contain both frequent
    itemsets it was generated from (Agrawal and Srikant, VLDB 1994). Every step is a join or an
    aggregation, and no itemsets are collected to the driver.

    The largest baskets, such as a crawler's, are too few to make an itemset frequent on their own.
    They are excluded from the self-join and only checked for candidates generated from the other
    baskets, which costs no more than generating those candidates.
    """
    singletons = basket_items.selectExpr(
        "basket", "slice(array(item), 1, 0) AS prefix", "item"
    )
    is_frequent = F.col("baskets") >= min_support
    levels = [materialize(_count_support(singletons).filter(is_frequent))]
    singletons = _semi_join(singletons, levels[0], _ITEMSET_KEY)
    large_baskets, num_large = _largest_baskets(singletons, min_support // 2)
    itemsets = join_lookup(singletons, large_baskets, ["basket"], "left_anti")
    large_basket_itemsets = large_basket_items = _semi_join(
        singletons, large_baskets, ["basket"]
    )

    for size in range(2, max_size + 1):
        joined = itemsets.withColumnRenamed("item", "last").join(
            itemsets, ["basket", "prefix"]
        )
        itemsets = joined.filter("last < item").selectExpr(
            "basket", "array_append(prefix, last) AS prefix", "item"
        )
        candidates = materialize(
            _count_support(itemsets).filter(F.col("baskets") >= min_support - num_large)
        )
        prefixes = large_basket_itemsets.selectExpr(
            "basket", "array_append(prefix, item) AS prefix"
        )
        extensions = prefixes.join(candidates.select(_ITEMSET_KEY), "prefix")
        large_basket_itemsets = materialize(
            extensions.join(large_basket_items, ["basket", "item"], "semi")
        )
        support = (
            candidates.unionByName(_count_support(large_basket_itemsets))
            .groupBy(_ITEMSET_KEY)
            .agg(*sum_columns("baskets"))
        )
        levels.append(materialize(support.filter(is_frequent)))
        if size < max_size:
            itemsets = _semi_join(itemsets, levels[-1], _ITEMSET_KEY)
    frequent_itemsets = reduce(DataFrame.union, levels)
    return frequent_itemsets.selectExpr(
        "array_append(prefix, item) AS items", "baskets"
    )


def _count_support(itemsets: DataFrame) -> DataFrame:
    return itemsets.groupBy(_ITEMSET_KEY).agg(row_count("baskets"))


def _semi_join(df: DataFrame, lookup: DataFrame, join_keys: list[str]) -> DataFrame:
    return materialize(
        join_lookup(df, lookup.select(join_keys), join_keys, "left_semi")
    )


def _largest_baskets(
    basket_items: DataFrame, max_baskets: int
) -> tuple[DataFrame, int]:
    """Return the baskets at or above a power-of-two size cutoff, along with their count.

    The cutoff is the lowest that selects at most `max_baskets` baskets.
    """
    sizes = basket_items.groupBy("basket").agg(
        F.floor(F.log2(F.count("*"))).alias("power")
    )
    sizes = materialize(sizes)
    exponents = []
    num_selected = 0
    for exponent, num_baskets in sorted(
        sizes.groupBy("power").count().collect(), reverse=True
    ):
        if num_selected + num_baskets > max_baskets:
            break
        exponents.append(exponent)
        num_selected += num_baskets
    return sizes.filter(F.col("power").isin(exponents)).select("basket"), num_selected
