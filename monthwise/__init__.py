"""Monthly activity report analytics on Spark.

Turns monthly activity reports of health facilities (CSV matrices and
workbooks, one row per indicator and one column per month) into a validated
monthly fact table, and computes indicators, seasonality, forecasts and
staffing efficiency over any number of facilities and years at once.
"""

__version__ = "0.1.0"
