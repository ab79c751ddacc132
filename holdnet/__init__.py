"""holdnet: corporate-ownership graph analytics on Spark DataFrames.

The package turns company and investment registers into vertex and edge
tables, finds each company's ultimate corporate parent, and works out the
members of enterprise groups.  Everything is a function from DataFrames to
DataFrames, so it composes with ordinary Spark code and runs on a cluster.
"""

__version__ = "0.1.0"
