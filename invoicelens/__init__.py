"""Spark-native analytics for retail invoice lines.

The library takes raw invoice-line extracts through a text staging table, a typed and
duplicate-flagged clean layer, a star schema (item, customer, country and calendar
dimensions plus a line-grain fact) and on to sales, product, country, order and
customer (RFM) analyses, with audit, constraint and reconciliation jobs at each stage.

Every job is a function from DataFrames to a DataFrame built on Spark's built-in
functions, so Catalyst can prune, push down and plan it for a cluster.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
