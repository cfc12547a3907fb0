"""Whole jobs over a folder of airplay tables.

Each job takes ``(spark, folder)`` plus keyword parameters and returns a
DataFrame.  Jobs that store results write them under the session's shared
working folder (``spark.checkpoint.dir``) and return what they wrote.
"""

# Chart time used when a job is run without one: 2018-01-16 00:00 UTC.
CHART_TIME = 1516060800
# A historical chart time, 2018-01-09 00:00 UTC, one week earlier.
HISTORICAL_CHART_TIME = 1515456000
