"""storepulse: a PySpark library for retail store-operations scorecards.

It turns store, login, sales, renovation, stock, purchase and transfer tables
into per-store metrics and a scorecard for any date window, as lazy DataFrame
plans built from Spark's own expressions.
"""

__version__ = "0.1.0"
