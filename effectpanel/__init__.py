"""Spark-native measurement of whether an intervention changed an outcome.

The library turns landed outcome records (prescribing claims) and exposure
events (promotional payments) into a unit-by-period panel, and offers
DataFrame operators for cohorts, difference-in-differences, propensity score
matching, parallel-trend checks, cross-fitted uplift models with ranking and
stability diagnostics, and the sizing and pricing of holdout experiments.

Every operator takes and returns Spark DataFrames; only small parameter
values (period lists, category levels, bucket boundaries, model coefficients)
ever reach the Spark driver.
"""

__version__ = "0.1.0"
