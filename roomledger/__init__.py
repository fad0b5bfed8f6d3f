"""roomledger: a Spark-native short-term-rental data warehouse.

The package reads listing, calendar, review and date files of a rental
marketplace, conforms them, builds a star schema (dimensions with dense
surrogate keys, booking and review facts, a monthly revenue fact), keeps the
dimensions current as change feeds arrive (insert-only, overwrite, versioned
history, previous-value column), and answers business questions about
revenue, occupancy, review quality, long-stay share and price factors.

Everything is a function from DataFrames (and parameters) to a DataFrame, so
Catalyst sees one declarative plan per question.
"""

from roomledger.session import build_session, warehouse_root

__all__ = ["build_session", "warehouse_root"]
