"""ledgerlens: bank ledger analytics on Spark.

Loads the accounting feeds of a bank (postings, balance snapshots, account,
currency and rate versions, the chart of ledger accounts), builds the daily
turnover and balance marts, and aggregates them into the monthly Form 101
trial balance.  Every step is a DataFrame transformation over a whole date
range with exact decimal arithmetic.
"""

__version__ = "0.1.0"
