"""Bank-ledger analytics on Spark.

Cleans delivered CSV extracts into keyed staging tables, joins postings to
versioned accounts and exchange rates, builds daily turnover and running
balance marts in exact decimals, and rolls them up into a monthly trial
balance (Form 101) that can be exported and re-imported.  Every step is a
DataFrame function over a whole date range; write steps are separate.
"""

__version__ = "0.1.0"
