"""Emporia: an e-commerce lakehouse on Apache Spark.

Raw shop data (customers, catalogue, orders, order lines, reviews, web sessions and
clickstream events) lands as CSV files, streams into append-only bronze tables, is
cleaned into typed silver tables and modelled into a gold star schema with a
data-quality report on top. Every step is a DataFrame transformation, so Catalyst
plans and Spark executes it at any scale.
"""

__version__ = "0.1.0"
