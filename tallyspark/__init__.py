"""Spark-native billing analytics.

The library turns wide billing sheets (a preamble, three header records and
one record per billing date) into a long fact table and computes the billing
reports over it: totals per country label, market totals per period, and
twelve descriptive statistics per segment, plus the data-quality, revision,
time-series and streaming jobs that keep those reports honest on a dirty
feed.  Every job is a DataFrame-in, DataFrame-out function built from native
Spark expressions so that Catalyst plans it and the work scales with the
cluster.
"""

__version__ = "0.1.0"
