"""Runnable report jobs over the layers of a set of feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopsnap.jobs.common import DEFAULT_NOW, Layers
from shopsnap.operators import reports
from shopsnap.operators.gold import product_lifetime as lifetime


def bronze_volumes(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Bronze row counts per domain and snapshot."""
    layers = Layers(spark, data_dir, now)
    return reports.bronze_volumes({d: layers.bronze(d) for d in ("products", "users", "carts")})


def preview_bronze_products(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A few Bronze product rows with nested rating and lineage."""
    return reports.preview_bronze_products(Layers(spark, data_dir).bronze("products"), n)


def preview_bronze_users(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A few Bronze user rows with nested name and address."""
    return reports.preview_bronze_users(Layers(spark, data_dir).bronze("users"), n)


def preview_bronze_carts(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A few Bronze cart rows with their product arrays."""
    return reports.preview_bronze_carts(Layers(spark, data_dir).bronze("carts"), n)


def recent_products(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """Most recent Silver product rows."""
    return reports.recent_products(Layers(spark, data_dir).silver_products, n)


def recent_users(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """Most recent Silver user rows."""
    return reports.recent_users(Layers(spark, data_dir).silver_users, n)


def recent_cart_items(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Most recent Silver cart lines."""
    return reports.recent_cart_items(Layers(spark, data_dir).silver_cart_items, n)


def product_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: first and last snapshot, mean price and rating over all history."""
    return lifetime(Layers(spark, data_dir).silver_products)


def product_catalog(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The product dimension by category with lifetime statistics."""
    return reports.product_catalog(Layers(spark, data_dir).dim_products, n)


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer of the user dimension, by region."""
    return reports.customer_directory(Layers(spark, data_dir).dim_users)


def recent_fact_lines(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Latest lines of the sales fact."""
    return reports.recent_fact_lines(Layers(spark, data_dir).fact, n)


def category_month_report(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Category-by-month sales in month and category order."""
    return reports.category_month_report(Layers(spark, data_dir).sales_by_category_month, n)


def region_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-by-month sales, months in order and regions by revenue."""
    return reports.region_month_report(Layers(spark, data_dir).sales_by_region_month)


def sales_trend_view(spark: SparkSession, data_dir: str, view_name: str = "sales_trend") -> DataFrame:
    """Monthly category sales registered as a named view."""
    return reports.sales_trend_view(Layers(spark, data_dir).sales_by_category_month, view_name)


def cross_domain_lines(spark: SparkSession, data_dir: str, n: int = 40) -> DataFrame:
    """Latest high-value lines joined to the product and customer of the same snapshot."""
    layers = Layers(spark, data_dir)
    return reports.cross_domain_lines(layers.silver_cart_items, layers.silver_products,
                                      layers.silver_users, n)


def top_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top customers by revenue, grouped by name and region at each snapshot."""
    layers = Layers(spark, data_dir)
    return reports.top_customers(layers.silver_cart_items, layers.silver_products, layers.silver_users, n)


def revenue_by_category_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units per category and customer region."""
    return reports.revenue_by_category_region(Layers(spark, data_dir).fact)


def category_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and rating profile of each category."""
    return reports.category_price_profile(Layers(spark, data_dir).dim_products)


def customer_360(spark: SparkSession, data_dir: str, view_name: str = "customer_360") -> DataFrame:
    """Per customer: distinct carts and revenue with current name and region, as a view."""
    layers = Layers(spark, data_dir)
    return reports.customer_360(layers.fact, layers.dim_users, view_name)


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, units and carts rolled up from the category mart."""
    return reports.monthly_revenue_trend(Layers(spark, data_dir).sales_by_category_month)


def price_movers(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Products whose monthly mean price moved most."""
    return reports.price_movers(Layers(spark, data_dir).price_history, n)


def category_revenue_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue change per category."""
    return reports.category_revenue_delta(Layers(spark, data_dir).sales_by_category_month)


def price_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mix of products by price band."""
    return reports.price_band_mix(Layers(spark, data_dir).silver_products)
