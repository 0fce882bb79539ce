"""Publish every dashboard report from one consistent ledger version.

The upload job commits a ledger version first; every report is then computed from
that pinned version and written under the version's own
folder, so a dashboard never mixes reports of two different loads.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ventana.operators import customers, lookup, products, profiling, recommend, summary
from ventana.plans.loading import apply_uploads, ledger_store
from ventana.sources.tables import read_uploads

# Report name -> operator over the ledger.
DASHBOARD_REPORTS = {
    "dashboard_summary": summary.summary_kpis,
    "top_customers": summary.top_customers,
    "landing_stats": summary.landing_stats,
    "sales_rep_scorecard": summary.sales_rep_scorecard,
    "customer_segments": customers.customer_segments,
    "purchase_frequency": customers.purchase_frequency,
    "customer_ranking": customers.customer_ranking,
    "customer_type_sales": customers.customer_type_sales,
    "most_profitable_customers": customers.most_profitable_customers,
    "customer_type_share": customers.type_share,
    "customer_type_share_top": customers.type_share_top_n,
    "customer_type_share_summary": customers.type_share_summary,
    "acquisition_trend": customers.acquisition_trend,
    "top_products": products.top_products,
    "product_comparison": products.product_comparison,
    "product_monthly_trends": products.product_trends,
    "product_trend_matrix": products.product_trend_matrix,
    "product_rotation": products.product_rotation,
    "product_pareto": products.pareto,
    "date_coverage": profiling.date_coverage,
    "dimension_profile": profiling.dimension_profile,
    "sales_rep_list": lookup.sales_reps,
    "recommend_lines": recommend.recommend_lines,
    "recommend_customers": recommend.recommend_customers,
    "customer_ranking_stats": lambda df: customers.customer_ranking_stats(customers.customer_ranking(df)),
    "acquisition_stats": lambda df: customers.acquisition_stats(customers.acquisition_trend(df)),
    "acquisition_momentum": lambda df: customers.acquisition_momentum(customers.acquisition_trend(df)),
    "acquisition_momentum_stats": lambda df: customers.acquisition_momentum_stats(
        customers.acquisition_momentum(customers.acquisition_trend(df))
    ),
    "customer_360": customers.customer_360,
    "product_comparison_stats": lambda df: products.product_comparison_stats(products.product_comparison_ranked(df)),
    "product_rotation_stats": lambda df: products.product_rotation_stats(products.product_rotation_ranked(df)),
    "product_pareto_stats": lambda df: products.pareto_stats(products.pareto(df)),
    "column_completeness": profiling.completeness,
    "sample_ledger_rows": profiling.sample_rows,
    "date_format_profile": profiling.date_formats,
    "first_purchases": profiling.first_purchases,
    "busiest_dates": profiling.busiest_dates,
    "dimension_coverage": profiling.dimension_coverage,
    "customer_profiles": recommend.customer_profiles,
    "category_affinity": lambda df: recommend.category_affinity(recommend.recommend_lines(df)),
    "search_recommendations": lambda df: recommend.search_recommendations(recommend.recommend_lines(df)),
}


def refresh_dashboard_reports(spark: SparkSession, tables_dir: str, parallel_jobs: int = 4) -> DataFrame:
    """Apply pending uploads, then write every report of the committed ledger version.

    Returns one row per published report: the ledger version, the report name, its
    row count and where it was written.
    """
    store = ledger_store(spark, tables_dir)
    apply_uploads(store, None, read_uploads(spark, tables_dir))
    version = store.latest().version
    ledger = store.read(version)
    out_root = f"{store.root}/reports/v{version}"

    def publish(item):
        name, report = item
        path = f"{out_root}/{name}"
        report(ledger).write.mode("overwrite").parquet(path)
        return int(version), name, int(spark.read.parquet(path).count()), path

    # The reports are independent small jobs, each reading its own few columns; submitting
    # a few at once keeps the cluster busy while each waits on its last stage.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        published = list(pool.map(publish, DASHBOARD_REPORTS.items()))
    return spark.createDataFrame(
        published, "ledger_version bigint, report string, row_count bigint, path string"
    )
