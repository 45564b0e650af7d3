"""Retail marketplace analytics on Spark DataFrames.

The package turns a marketplace's raw export (customers, purchases, order
lines, payments, reviews, products, sellers and category names) into curated
tables, builds an order-line profitability fact from them, and computes the
datasets behind every figure of the sales dashboard: KPIs, time series,
rankings, distributions, and product, customer, warehouse, review and
marketing views.

Layout:

* ``storeflow.sources``    readers and writers (Parquet, CSV, JDBC, landed API responses)
* ``storeflow.functions``  column expressions shared by every job (rounding, labels, dates)
* ``storeflow.operators``  DataFrame -> DataFrame building blocks (ETL, fact, filters, metrics)
* ``storeflow.plans``      end-to-end jobs over a folder of raw tables (ETL job, report job, queries)
* ``storeflow.streaming``  incremental decoding of API responses as they land
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
