"""Race-telemetry analytics on Spark.

Raw data-logger exports become cleaned, race-tagged samples; practice stints are
extended to race length; stored races are reduced to laps and compared on lap
time, fuel use and tyre wear.  Every operator is a DataFrame transformation
keyed by race, so one job handles any number of sessions.
"""

__version__ = "0.1.0"
