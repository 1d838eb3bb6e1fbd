"""adlens: advertising-log analytics and audience profiling on Spark.

The package turns ad-exchange logs into funnel reports, audience tags and
resolved user profiles.  Every operator is a function from DataFrames to a
DataFrame; reading and writing tables is kept in :mod:`adlens.sources`.
"""

__version__ = "0.1.0"
