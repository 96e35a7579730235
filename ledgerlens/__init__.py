"""Operational analytics for a fresh-produce B2B distributor, written as Spark DataFrame jobs.

The package turns six operational tables (order headers, order line items, companies, products,
routes and the route-to-order bridge) into the reports a distribution business reviews every week:
order health, fill rate, receivables, pricing audits, environmental impact and late delivery, plus
the data-quality checks that say how far those figures can be trusted.

Every report is a pure function from DataFrames to a lazy DataFrame built from Spark's own
expressions, so Catalyst prunes columns, pushes the date window into the Parquet scan and plans the
joins; nothing collects to the driver.
"""

from ledgerlens.sources.tables import Tables, load_table, load_tables

__all__ = ["Tables", "load_table", "load_tables"]
