"""Publish the sales and delivery reports, and refresh the dashboard from them.

A report *snapshot* is a directory with the CSV tables and ``kpis.json``. It replaces the previous snapshot only
after all of its files are written, so readers never see a mix of data from different runs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marketmill.functions.ids import compute_with_packed_ids
from marketmill.functions.sql import identifier, named_columns
from marketmill.operators import customers, dashboard, kpis, sales
from marketmill.operators.ranking import desc_by_measure
from marketmill.plans.models import Models
from marketmill.quality.profiles import row_counts
from marketmill.session import run_concurrently
from marketmill.settings import DEFAULTS, Settings
from marketmill.sources.csv_files import CsvTable, write_csv
from marketmill.sources.filesystem import Folder
from marketmill.sources.scratch import materialize_small
from marketmill.sources.versions import Versions

log = logging.getLogger(__name__)

SALES = "sales_readiness"
DELIVERY = "delivery_readiness"
KPI_DOCUMENT = "kpis.json"

_AMOUNT_TYPE = "decimal(38,2)"


class ReportTable(NamedTuple):
    """The read schema of a published table, and the column summed for its control total."""

    schema: str
    total_of: str


# The matrix also has one column per top state, and its control total sums all of those columns.
MATRIX_TABLE = "category_by_state_revenue"
REPORT_TABLES = {
    "monthly_sales": ReportTable(
        f"month_start date, orders bigint, customers bigint, items_sold bigint, gross_merchandise_value {_AMOUNT_TYPE}, "
        f"freight_value {_AMOUNT_TYPE}, total_revenue {_AMOUNT_TYPE}, avg_order_value double, avg_review_score double, "
        "late_delivery_rate double",
        "total_revenue",
    ),
    "top50_products_by_month": ReportTable(
        f"month_start date, product_id string, category string, units_sold bigint, orders bigint, revenue {_AMOUNT_TYPE}, "
        f"freight {_AMOUNT_TYPE}, revenue_rank int",
        "revenue",
    ),
    MATRIX_TABLE: ReportTable("category string", "0"),
    "customer_segments": ReportTable(
        f"customer_segment string, customers bigint, revenue {_AMOUNT_TYPE}, avg_ltv double, avg_orders double, "
        "revenue_share double, customer_share double",
        "revenue",
    ),
    "gold_customer_categories": ReportTable(
        f"category string, revenue {_AMOUNT_TYPE}", "revenue"
    ),
    "top50_sellers": ReportTable(
        "seller_id string, seller_state string, seller_city string, units_sold bigint, orders bigint, "
        f"revenue {_AMOUNT_TYPE}, distinct_products bigint, avg_seller_handling_days double, late_rate double, "
        "avg_review_score double, cum_share double",
        "revenue",
    ),
    "delivery_by_state": ReportTable(
        "customer_state string, delivered_orders bigint, avg_delivery_days double, avg_estimated_days double, "
        "late_rate double, avg_days_late_when_late double, avg_seller_handling_days double, "
        "avg_carrier_transit_days double, avg_freight_value double, avg_review_score double",
        "delivered_orders",
    ),
}

# A report builder returns the tables to publish by name, plus its KPI rows under the KPI_DOCUMENT key.
ReportBuilder = Callable[[Models], dict[str, DataFrame]]


def _round_columns(rows: DataFrame, scale: int) -> DataFrame:
    column_exprs = {
        name: f"round({name}, {scale})" if dtype == "double" else name
        for name, dtype in rows.dtypes
    }
    return rows.select(*named_columns(**column_exprs))


def _build_sales_trend_report(models: Models) -> dict[str, DataFrame]:
    monthly_df = models.monthly_sales
    window = models.settings.window
    return {
        "monthly_sales": sales.filter_to_window(monthly_df, window).orderBy(
            "month_start"
        ),
        KPI_DOCUMENT: kpis.sales_trend_kpis(monthly_df, window),
    }


def _build_product_report(models: Models) -> dict[str, DataFrame]:
    top_products_df = sales.top_products_in_window(
        models.top_products_monthly, models.settings.window
    )
    return {
        "top50_products_by_month": top_products_df.orderBy(
            "month_start", "revenue_rank"
        ),
        KPI_DOCUMENT: kpis.product_kpis(
            top_products_df, models.monthly_sales, models.settings
        ),
    }


def _build_region_report(models: Models) -> dict[str, DataFrame]:
    category_sales_df = models.category_region_sales
    top_states = sales.leading_states(category_sales_df, kpis.TOP_N)
    return {
        MATRIX_TABLE: sales.category_state_matrix(
            sales.category_state_cells(category_sales_df, top_states), top_states
        ),
        KPI_DOCUMENT: kpis.region_kpis(category_sales_df),
    }


def _build_segment_report(models: Models) -> dict[str, DataFrame]:
    summary_df = customers.segment_summary(models.customer_segments).drop(
        "repeat_customers"
    )
    return {
        "customer_segments": _round_columns(
            summary_df.orderBy(*desc_by_measure("revenue", "customer_segment")), 3
        ),
        KPI_DOCUMENT: kpis.segment_kpis(models.customer_segments),
    }


def _build_gold_category_report(models: Models) -> dict[str, DataFrame]:
    model_names = (
        "customer_segments",
        "fact_order_items",
        "stg_customers",
        "dim_products",
    )
    inputs = {name: models.table(name) for name in model_names}
    id_columns = ("customer_id", "customer_unique_id", "product_id")
    ranked_df = materialize_small(
        compute_with_packed_ids(
            inputs,
            id_columns,
            lambda tables: customers.segment_top_categories(*tables.values()),
        )
    )
    return {
        "gold_customer_categories": ranked_df.orderBy("category_rank").select(
            "category", "revenue"
        ),
        KPI_DOCUMENT: kpis.gold_category_kpis(ranked_df),
    }


def _build_seller_report(models: Models) -> dict[str, DataFrame]:
    return {
        "top50_sellers": sales.top_sellers(models.seller_performance)
        .orderBy("seller_rank")
        .drop("seller_rank"),
        KPI_DOCUMENT: kpis.seller_kpis(
            models.seller_performance, models.settings.head_share
        ),
    }


def _build_delivery_report(models: Models) -> dict[str, DataFrame]:
    by_state_df = models.delivery_performance_by_state
    return {
        "delivery_by_state": _round_columns(
            by_state_df.orderBy(
                *desc_by_measure("avg_delivery_days", "customer_state")
            ),
            3,
        ),
        KPI_DOCUMENT: kpis.delivery_kpis(
            models.order_measures,
            by_state_df,
            models.monthly_totals,
            models.settings.window,
        ),
    }


SECTIONS: dict[str, Sequence[ReportBuilder]] = {
    SALES: (
        _build_sales_trend_report,
        _build_product_report,
        _build_region_report,
        _build_segment_report,
        _build_gold_category_report,
        _build_seller_report,
    ),
    DELIVERY: (_build_delivery_report,),
}


def publish_reports(
    models: Models, output_dir: str, sections: Sequence[str] = tuple(SECTIONS)
) -> DataFrame:
    """Write a new snapshot under ``output_dir`` from stored facts and marts, and return its unrounded KPI rows.

    The snapshot contains only the given ``sections``. The dashboard needs both sections, so write partial snapshots
    to a separate directory.
    """
    spark = models.spark

    def write_report(builder: ReportBuilder) -> DataFrame:
        outputs = builder(models)

        def materialize_output(name: str) -> DataFrame | None:
            return (
                materialize_small(outputs[name])
                if name == KPI_DOCUMENT
                else write_csv(outputs[name], f"{version_dir}/{name}.csv")
            )

        return run_concurrently(spark, materialize_output, outputs)[KPI_DOCUMENT]

    with Versions(spark, output_dir).publish() as version_dir:
        kpis_by_builder = run_concurrently(
            spark,
            write_report,
            [builder for section in sections for builder in SECTIONS[section]],
        )
        kpis_df = reduce(DataFrame.union, kpis_by_builder.values()).coalesce(1)
        document_df = kpis.build_kpi_document(kpis_df, sections, models.settings.window)
        document_df.write.json(f"{version_dir}/{KPI_DOCUMENT}", ignoreNullFields=False)
    log.info("published reports in %s", version_dir)
    return kpis_df


class Edition:
    """The latest published reports under ``report_dir``. Reading a missing file raises ``FileNotFoundError``."""

    def __init__(
        self, spark: SparkSession, report_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.folder = Versions(spark, report_dir).latest().path

    def table(self, name: str) -> DataFrame:
        """Read one of :data:`REPORT_TABLES` with its schema applied."""
        source = CsvTable(self.spark, self.folder, f"{name}.csv")
        state_columns = source.columns[1:] if name == MATRIX_TABLE else []
        return source.read(
            REPORT_TABLES[name].schema
            + "".join(
                f", {identifier(state)} {_AMOUNT_TYPE}" for state in state_columns
            )
        )

    def tables(self) -> dict[str, DataFrame]:
        return run_concurrently(self.spark, self.table, REPORT_TABLES)

    def kpis(self) -> DataFrame:
        """Read the KPI document as a single row with one struct per section."""
        folder = Folder(self.spark, self.folder)
        if not folder.has(KPI_DOCUMENT):
            raise FileNotFoundError(f"Missing KPI document: {folder / KPI_DOCUMENT}")
        return self.spark.read.schema(kpis.document_schema(self.settings.window)).json(
            folder / KPI_DOCUMENT, mode="FAILFAST"
        )

    def verify(self) -> DataFrame:
        """Check that every value in every file parses, and return each table's size and control total."""
        if len(self.kpis().collect()) != 1:
            raise ValueError(
                f"{self.folder}/{KPI_DOCUMENT} doesn't hold exactly one document"
            )
        return materialize_small(
            reduce(DataFrame.union, starmap(_control_totals, self.tables().items()))
        ).drop("digest")


def _control_totals(name: str, rows: DataFrame) -> DataFrame:
    amount_expr = " + ".join(
        [
            REPORT_TABLES[name].total_of,
            *map(identifier, rows.columns[1:] if name == MATRIX_TABLE else []),
        ]
    )
    return rows.selectExpr(
        f"'{name}' AS dataset",
        "count(*) AS row_count",
        f"{len(rows.columns)} AS column_count",
        f"double(coalesce(sum({amount_expr}), 0)) AS total",
        "max(hash(*)) AS digest",
    )


def publish_findings(snapshot: Edition, output_dir: str) -> DataFrame:
    """Write a snapshot's management findings as CSV under ``output_dir``, and return them."""
    findings_df = materialize_small(
        dashboard.management_findings(snapshot.kpis(), snapshot.settings.currency)
    )
    with Versions(snapshot.spark, output_dir).publish() as version_dir:
        write_csv(
            findings_df.select("theme", "finding", "evidence", "implication"),
            f"{version_dir}/findings.csv",
        )
    return findings_df


@dataclass(frozen=True)
class Dashboard:
    panels: DataFrame
    findings: DataFrame
    row_counts: Mapping[str, int]


def refresh_dashboard(snapshot: Edition, findings_dir: str) -> Dashboard:
    """Build the dashboard's panels and findings from the published files, without querying the warehouse."""
    tables = snapshot.tables()
    counts = row_counts(tables)
    for name, row_count in counts.items():
        log.info("read %s: %d rows", name, row_count)
    panels_df = dashboard.dashboard_panels(
        tables, snapshot.kpis(), snapshot.settings.currency
    )
    return Dashboard(panels_df, publish_findings(snapshot, findings_dir), counts)


def publish_category_state_tables(
    category_sales_df: DataFrame, output_dir: str, num_states: int = 5
) -> DataFrame:
    """Write two CSV pivot tables of the top categories by the top states, and return the unpivoted data."""
    spark = category_sales_df.sparkSession
    top_states = sales.leading_states(category_sales_df, num_states)
    cells_df = materialize_small(
        sales.category_state_cells(category_sales_df, top_states)
    )
    pivot_builders = {
        "matrix": sales.category_state_matrix,
        "crosstab": sales.category_state_crosstab,
    }
    with Versions(spark, output_dir).publish() as version_dir:
        run_concurrently(
            spark,
            lambda name: write_csv(
                pivot_builders[name](cells_df, top_states), f"{version_dir}/{name}.csv"
            ),
            pivot_builders,
        )
    return cells_df
