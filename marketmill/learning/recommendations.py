"""Product recommendations for a campaign audience.

A customer's next purchase is modelled in two steps: the category, from their purchase history smoothed with
a global prior, and then the product within that category, by buyer count. The prior weight is learned from
the data. Most customers have bought only once, so user-based or item-based collaborative filtering would have
little signal, and would also have quadratic cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from marketmill.functions.sql import literal, named_columns
from marketmill.operators.ranking import with_running_total
from marketmill.operators.star import with_customer, with_category
from marketmill.sources.scratch import materialize

# Candidate weights for the global category prior, expressed as pseudo-counts of purchases.
PRIOR_WEIGHTS = (0.25, 1.0, 4.0, 16.0, 64.0, 256.0)

_CUSTOMER_KEY = "customer_unique_id"


def get_distinct_purchases(
    order_lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the distinct purchases of catalogued products by known customers, with each product's category."""
    purchases = with_category(
        with_customer(order_lines, customers).filter(f"{_CUSTOMER_KEY} IS NOT NULL"),
        products,
        "inner",
    )
    return purchases.select(_CUSTOMER_KEY, "product_id", "category").distinct()


def _count_category_purchases(purchases: DataFrame) -> DataFrame:
    """Count each customer's products per category (``in_category``) and in total (``in_all``)."""
    counts = purchases.groupBy(_CUSTOMER_KEY, "category").agg(
        *named_columns(in_category="count(*)")
    )
    return counts.selectExpr(
        "*", f"sum(in_category) OVER (PARTITION BY {_CUSTOMER_KEY}) AS in_all"
    )


def _select_prior_weight(
    purchase_counts: DataFrame, category_totals: DataFrame
) -> float:
    """Return the prior weight that maximises the leave-one-out log-likelihood of the purchased categories."""
    probabilities = (
        f"(in_category - 1 + {weight} * category_buyers / all_buyers) / (in_all - 1 + {weight})"
        for weight in map(literal, PRIOR_WEIGHTS)
    )
    repeat_buyers = purchase_counts.filter("in_all > 1").join(
        category_totals, "category"
    )
    log_likelihoods = repeat_buyers.selectExpr(
        *(f"coalesce(sum(in_category * ln({p})), 0)" for p in probabilities)
    )
    return max(zip(log_likelihoods.first(), PRIOR_WEIGHTS, strict=True))[1]


def _generate_candidates(
    customers: DataFrame, audience_purchases: DataFrame, purchases: DataFrame, k: int
) -> DataFrame:
    """Return unpurchased candidate products for each customer, guaranteed to include their top ``k``.

    Products are ranked by popularity in consecutive lists (``shelf``): a global list, then one per category. A
    customer's top products are the highest-ranked unpurchased ones in the global list or in their own categories'
    lists. Each is at most ``k`` positions after the start of a list or after a product the customer has bought.
    """
    popularity = purchases.groupBy("product_id", "category").agg(
        *named_columns(buyers="count(*)")
    )
    exploded = popularity.selectExpr(
        "*", "explode(array('all', 'category ' || category)) AS shelf"
    )
    order_by = [asc("shelf"), desc("buyers"), asc("product_id")]
    rankings = materialize(
        with_running_total(exploded, order_by, "buyers", "place").select(
            *exploded.columns, "place"
        )
    )
    offsets = materialize(
        rankings.groupBy("shelf").agg(*named_columns(before_start="min(place) - 1"))
    )
    anchors = (
        audience_purchases.join(rankings.join(offsets, "shelf"), "product_id")
        .selectExpr(_CUSTOMER_KEY, "explode(array(before_start, place)) AS anchor")
        .filter("anchor > 0")
        .union(customers.selectExpr(_CUSTOMER_KEY, "0"))
    )
    positions = anchors.selectExpr(
        _CUSTOMER_KEY, f"explode(sequence(anchor + 1, anchor + {k})) AS place"
    )
    candidates = (
        positions.join(rankings, "place")
        .select(_CUSTOMER_KEY, *popularity.columns)
        .distinct()
    )
    return candidates.join(
        audience_purchases, [_CUSTOMER_KEY, "product_id"], "left_anti"
    )


def recommend(
    purchases: DataFrame,
    audience: DataFrame,
    k: int = 5,
    crowd_weight: float | None = None,
) -> DataFrame:
    """Return the top ``k`` products for each customer in ``audience``, excluding those they have already bought.

    ``purchases`` is the output of :func:`get_distinct_purchases` for all customers. ``score`` is the modelled
    probability that the product is the customer's next purchase.
    """
    purchases = materialize(purchases)
    category_totals = materialize(
        purchases.groupBy("category")
        .agg(*named_columns(category_buyers="count(*)"))
        .selectExpr("*", "sum(category_buyers) OVER () AS all_buyers")
    )
    prior_weight = literal(
        crowd_weight
        or _select_prior_weight(_count_category_purchases(purchases), category_totals)
    )
    customers = audience.filter(f"{_CUSTOMER_KEY} IS NOT NULL").select(_CUSTOMER_KEY)
    audience_purchases = materialize(
        purchases.join(customers, _CUSTOMER_KEY, "left_semi")
    )
    purchase_counts = audience_purchases.groupBy(_CUSTOMER_KEY, "category").agg(
        *named_columns(in_category="count(*)")
    )
    customer_totals = audience_purchases.groupBy(_CUSTOMER_KEY).agg(
        *named_columns(in_all="count(*)")
    )
    score = f"appeal / (coalesce(in_all, 0) + {prior_weight})"
    raw_score = f"buyers * (coalesce(in_category, 0) / category_buyers + {prior_weight} / all_buyers)"
    return (
        _generate_candidates(customers, audience_purchases, purchases, k)
        .join(category_totals, "category")
        .join(purchase_counts, [_CUSTOMER_KEY, "category"], "left")
        .selectExpr(_CUSTOMER_KEY, "product_id", "category", f"{raw_score} AS appeal")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {_CUSTOMER_KEY} ORDER BY appeal DESC, product_id) AS offer_rank",
        )
        .filter(f"offer_rank <= {k}")
        .join(customer_totals, _CUSTOMER_KEY, "left")
        .selectExpr(
            _CUSTOMER_KEY, "offer_rank", "product_id", "category", f"{score} AS score"
        )
    )
