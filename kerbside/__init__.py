"""Parking operations analytics on Apache Spark.

The package turns the tables of a multi-floor parking operator (accounts,
vehicles, bays, rates, time-of-day tariffs, stays, bookings, payments, fines,
daily reports, the slot event log and the API request log) into DataFrame
jobs: tariff billing, ledgers, occupancy and revenue reports, integrity
checks, bulk application of API requests, and Structured Streaming jobs that
keep slot state and daily totals current.

Layout:

- ``kerbside.sources``: declared schemas, typed table scans, intake and sinks.
- ``kerbside.functions``: column expressions shared by the operators
  (text normalisation, wall-clock time arithmetic, exact money, ranking).
- ``kerbside.operators``: DataFrame-to-DataFrame operators.
- ``kerbside.plans``: named jobs that read a table folder and run operators.
- ``kerbside.streaming``: Structured Streaming jobs.
"""

__version__ = "0.1.0"
