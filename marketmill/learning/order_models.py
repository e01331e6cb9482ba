"""Order-level models for late delivery risk, delivery time estimates and low review risk.

Each model is trained on historical orders and can score any order with the required columns. Missing features
and unseen sellers or states are treated as average.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.geo import great_circle_km
from marketmill.functions.sql import literal, named_columns
from marketmill.session import run_concurrently
from marketmill.sources.scratch import create_literal_df, materialize

# Target encodings are smoothed towards the global mean with a prior equivalent to this many orders.
PRIOR_ORDERS = 10
PENALTY = 0.001
PROBABILITY_MARGIN = 1e-6


class TargetEncoding(NamedTuple):
    """A feature that encodes ``key`` by the mean ``outcome`` of the training orders with that key.

    Unlike one-hot encoding, it keeps the model size independent of the number of sellers or states.
    """

    key: str
    outcome: str


@dataclass(frozen=True)
class FeatureSet:
    """A model's numeric and target-encoded features, defined as SQL expressions."""

    numbers: Mapping[str, str]
    records: Mapping[str, TargetEncoding]


def _log_days(days_col: str) -> str:
    return f"log1p(if({days_col} < 0, 0, {days_col}))"


PURCHASE_FEATURES = FeatureSet(
    numbers={
        "promise": _log_days("estimated_delivery_days"),
        "no_promise": "int(estimated_delivery_days IS NULL)",
        "distance": "sqrt(distance_km / 1000)",
        "no_distance": "int(distance_km IS NULL)",
        "same_state": "int(seller_state = customer_state)",
        "heaviness": "log1p(greatest(weight_g, 0) / 1000)",
        "no_seller": "int(seller_id IS NULL)",
    },
    records={
        "seller_handling": TargetEncoding(
            "seller_id", _log_days("seller_handling_days")
        ),
        "state_transit": TargetEncoding(
            "customer_state", _log_days("carrier_transit_days")
        ),
        "season_transit": TargetEncoding(
            "month(purchased_at)", _log_days("carrier_transit_days")
        ),
    },
)

IS_LOW_REVIEW = "review_score <= 2"

DELIVERY_FEATURES = FeatureSet(
    numbers={
        "late": "int(is_late)",
        "days_late": _log_days("delivery_delay_days"),
        "wait": _log_days("actual_delivery_days"),
        "several_items": "int(item_count > 1)",
        "split_order": "int(several_sellers)",
    },
    records={"seller_reviews": TargetEncoding("seller_id", f"int({IS_LOW_REVIEW})")},
)


def with_basket(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the ``seller_id`` of each order's first line, a ``several_sellers`` flag and the total ``weight_g``."""
    baskets = (
        order_lines.join(
            products.select("product_id", "product_weight_g"), "product_id", "left"
        )
        .groupBy("order_id")
        .agg(
            *named_columns(
                seller_id="min(nvl2(seller_id, struct(order_item_id, seller_id), NULL)).seller_id",
                several_sellers="min(seller_id) <> max(seller_id)",
                weight_g="sum(product_weight_g)",
            )
        )
    )
    return orders.join(baskets, "order_id", "left")


def with_route(
    orders: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join the seller and customer dimensions to add ``seller_state`` and the seller-to-customer ``distance_km``."""
    origins = sellers.selectExpr(
        "seller_id", "state AS seller_state", "lat AS seller_lat", "lng AS seller_lng"
    )
    return (
        orders.join(origins, "seller_id", "left")
        .join(customers.select("customer_id", "lat", "lng"), "customer_id", "left")
        .selectExpr(
            "* EXCEPT (seller_lat, seller_lng, lat, lng)",
            f"{great_circle_km('seller_lat', 'seller_lng', 'lat', 'lng')} AS distance_km",
        )
    )


class OrderModel:
    """An MLlib ``estimator`` fitted on ``train_df`` to predict the SQL expression ``label``."""

    def __init__(
        self,
        train_df: DataFrame,
        label: str,
        features: FeatureSet,
        estimator: Estimator,
    ) -> None:
        spark = train_df.sparkSession
        feature_cols = [*features.numbers, *features.records]
        self._inputs = features
        self._assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
        mean_exprs = {
            name: f"coalesce(avg({encoding.outcome}), 0)"
            for name, encoding in features.records.items()
        }
        self._means = train_df.agg(*named_columns(**mean_exprs)).first()
        self._records = run_concurrently(
            spark, lambda name: self._totals(train_df, name), features.records
        )
        examples = self._encoded(train_df, training=True).selectExpr(
            f"double({label}) AS label", *feature_cols
        )
        # As in Laplace smoothing, one pseudo-example per outcome keeps the fit defined on any training set. Their
        # features differ slightly because MLlib doesn't regularise constant features, making the system singular.
        pseudo_examples = create_literal_df(
            spark,
            [(y, *[y / 1000] * len(feature_cols)) for y in (0.0, 1.0)],
            examples.schema,
        )
        self._examples = self._assembler.transform(
            materialize(examples.union(pseudo_examples.coalesce(1)))
        )
        self._model: Model = estimator.fit(self._examples)

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add the feature columns and the ``prediction``."""
        return self._model.transform(
            self._assembler.transform(self._encoded(orders, training=False))
        )

    def training_fit(self) -> DataFrame:
        """Return the ``label`` and ``prediction`` for each training example."""
        return self._model.transform(self._examples)

    def _excess(self, name: str) -> str:
        return f"({self._inputs.records[name].outcome} - {literal(self._means[name])})"

    def _totals(self, train_df: DataFrame, name: str) -> DataFrame:
        by_key = train_df.groupBy(
            *named_columns(record_key=self._inputs.records[name].key)
        )
        return materialize(
            by_key.agg(
                *named_columns(
                    seen=f"count({self._excess(name)})",
                    excess=f"sum({self._excess(name)})",
                )
            )
        )

    def _encoded(self, orders: DataFrame, training: bool) -> DataFrame:
        """Add the feature columns, using leave-one-out target encoding during training to avoid leakage."""
        numeric_exprs = {
            name: f"coalesce(double({expr}), 0)"
            for name, expr in self._inputs.numbers.items()
        }
        encoded = orders.select("*", *named_columns(**numeric_exprs))
        for name, encoding in self._inputs.records.items():
            held_out = self._excess(name) if training else "NULL"
            smoothed_deviation = f"(excess - coalesce({held_out}, 0)) / (seen - nvl2({held_out}, 1, 0) + {PRIOR_ORDERS})"
            joined = encoded.join(
                self._records[name], F.expr(f"{encoding.key} = record_key"), "left"
            )
            encoded = joined.selectExpr(
                *encoded.columns, f"coalesce({smoothed_deviation}, 0) AS {name}"
            )
        return encoded


class RiskModel:
    """A logistic regression model for the probability of a binary outcome.

    With so few features, iteratively reweighted least squares needs a few passes where gradient methods need a hundred.
    """

    def __init__(self, train_df: DataFrame, label: str, features: FeatureSet) -> None:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=PENALTY, tol=0.01
        )
        self._model = OrderModel(train_df, label, features, estimator)

    def score(self, orders: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``, clipped to lie strictly between 0 and 1."""
        margin = literal(PROBABILITY_MARGIN)
        probability = f"least(greatest(prediction, {margin}), 1 - {margin})"
        return self._model.predict(orders).selectExpr(
            *orders.columns, f"{probability} AS {output_col}"
        )


def fit_late_delivery_risk(train_df: DataFrame) -> RiskModel:
    """Fit a late delivery classifier on delivered orders with basket and route columns."""
    return RiskModel(train_df, "is_late", PURCHASE_FEATURES)


def fit_low_review_risk(train_df: DataFrame) -> RiskModel:
    """Fit a classifier for review scores of 1 or 2 on reviewed orders with basket columns."""
    return RiskModel(train_df, IS_LOW_REVIEW, DELIVERY_FEATURES)


class DeliveryPromiseModel:
    """Predict the delivery days to promise so that about ``coverage`` of orders arrive on time.

    Delays are multiplicative, so log delivery days are regressed on the features known at purchase time.
    A single safety factor, taken from the training residuals, then applies at any shipping distance.
    """

    def __init__(self, train_df: DataFrame, coverage: float = 0.9) -> None:
        estimator = LinearRegression(
            regParam=PENALTY, standardization=False, solver="normal"
        )
        self._model = OrderModel(
            train_df, "log1p(actual_delivery_days)", PURCHASE_FEATURES, estimator
        )
        # Round the residuals to limit memory use: an exact percentile stores every distinct value.
        predictions = self._model.training_fit()
        self._margin = predictions.selectExpr(
            f"percentile(round(label - prediction, 3), {coverage})"
        ).first()[0]

    def promise(self, orders: DataFrame) -> DataFrame:
        """Add ``promised_days``. Delivery times are whole days, so rounding down doesn't reduce coverage."""
        days_expr = (
            f"int(greatest(floor(expm1(prediction + {literal(self._margin)})), 0))"
        )
        return self._model.predict(orders).selectExpr(
            *orders.columns, f"{days_expr} AS promised_days"
        )
