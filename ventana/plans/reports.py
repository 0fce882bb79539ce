"""Dashboard report jobs over the ``invoice_ledger`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ventana.operators import baskets, customers, demand, identity, lookup, products, profiling, restatement, retention, returns, spelling, summary
from ventana.sources.tables import read_ledger


# --- headline figures --------------------------------------------------------

def dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.summary_kpis(read_ledger(spark, tables_dir))


def dashboard_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.summary_kpis_approx(read_ledger(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.top_customers(read_ledger(spark, tables_dir))


def landing_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.landing_stats(read_ledger(spark, tables_dir))


def sales_rep_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.sales_rep_scorecard(read_ledger(spark, tables_dir))


# --- customers -------------------------------------------------------------

def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_segments(read_ledger(spark, tables_dir))


def purchase_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.purchase_frequency(read_ledger(spark, tables_dir))


def customer_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_ranking(read_ledger(spark, tables_dir))


def customer_ranking_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_ranking_stats(customers.customer_ranking(read_ledger(spark, tables_dir)))


def customer_ranking_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_ranking_full(read_ledger(spark, tables_dir))


def customer_type_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_type_sales(read_ledger(spark, tables_dir))


def most_profitable_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.most_profitable_customers(read_ledger(spark, tables_dir))


def customer_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.type_share(read_ledger(spark, tables_dir))


def customer_type_share_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.type_share_top_n(read_ledger(spark, tables_dir))


def customer_type_share_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.type_share_summary(read_ledger(spark, tables_dir))


def acquisition_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.acquisition_trend(read_ledger(spark, tables_dir))


def acquisition_trend_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.acquisition_trend_full(read_ledger(spark, tables_dir))


def acquisition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.acquisition_stats(customers.acquisition_trend(read_ledger(spark, tables_dir)))


def acquisition_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.acquisition_momentum(customers.acquisition_trend(read_ledger(spark, tables_dir)))


def acquisition_momentum_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    trend = customers.acquisition_trend(read_ledger(spark, tables_dir))
    return customers.acquisition_momentum_stats(customers.acquisition_momentum(trend))


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_360(read_ledger(spark, tables_dir))


# --- products --------------------------------------------------------------

def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.top_products(read_ledger(spark, tables_dir))


def product_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_comparison(read_ledger(spark, tables_dir))


def product_comparison_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_comparison_stats(products.product_comparison_ranked(read_ledger(spark, tables_dir)))


def product_comparison_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_comparison_approx(read_ledger(spark, tables_dir))


def product_monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_trends(read_ledger(spark, tables_dir))


def product_trend_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_trend_matrix(read_ledger(spark, tables_dir))


def product_rotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_rotation(read_ledger(spark, tables_dir))


def product_rotation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_rotation_stats(products.product_rotation_ranked(read_ledger(spark, tables_dir)))


def product_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.pareto(read_ledger(spark, tables_dir))


def product_pareto_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.pareto_full(read_ledger(spark, tables_dir))


def product_pareto_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.pareto_stats(products.pareto(read_ledger(spark, tables_dir)))


# --- profiling and lookup --------------------------------------------------

def column_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.completeness(read_ledger(spark, tables_dir))


def sample_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.sample_rows(read_ledger(spark, tables_dir))


def date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.date_coverage(read_ledger(spark, tables_dir))


def date_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.date_formats(read_ledger(spark, tables_dir))


def first_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.first_purchases(read_ledger(spark, tables_dir))


def busiest_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.busiest_dates(read_ledger(spark, tables_dir))


def dimension_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.dimension_profile(read_ledger(spark, tables_dir))


def dimension_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.dimension_profile_approx(read_ledger(spark, tables_dir))


def dimension_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.dimension_coverage(read_ledger(spark, tables_dir))


def browse_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.browse(read_ledger(spark, tables_dir))


def search_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.search(read_ledger(spark, tables_dir))


def sales_rep_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.sales_reps(read_ledger(spark, tables_dir))


def rep_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.rep_monthly_sales(read_ledger(spark, tables_dir))


def credit_note_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.credit_note_summary(read_ledger(spark, tables_dir))


def customer_churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.churn_risk(read_ledger(spark, tables_dir))


def supplier_margin_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.supplier_margin(read_ledger(spark, tables_dir))


def rep_customer_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.rep_customer_overlap(read_ledger(spark, tables_dir))


def customer_type_sales_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_type_sales_top(read_ledger(spark, tables_dir))


def customer_churn_risk_by_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.churn_risk_by_invoice(read_ledger(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.cohort_retention(read_ledger(spark, tables_dir))


def customer_identity_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.customer_identity_map(read_ledger(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.products_bought_together(read_ledger(spark, tables_dir))


def cross_sell_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.cross_sell_gaps(read_ledger(spark, tables_dir))


def match_credit_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.match_credit_notes(read_ledger(spark, tables_dir))


def margin_change_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restatement.margin_change_bridge(read_ledger(spark, tables_dir))


def late_sales_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restatement.late_sales_restatement(read_ledger(spark, tables_dir))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.product_demand_forecast(read_ledger(spark, tables_dir))


def similar_customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spelling.similar_customer_names(read_ledger(spark, tables_dir))
