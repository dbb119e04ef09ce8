"""Table-level transforms: each takes DataFrames and returns a DataFrame.

Every join and group key includes ``bdp_day``, so one plan can cover any
number of days and a multi-day run equals the union of single-day runs.
"""
