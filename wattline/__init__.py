"""wattline: Spark-native analytics and forecasting for keyed electricity-load series.

The library is a set of DataFrame -> DataFrame operators (``operators``,
``functions``, ``models``), table readers and writers (``sources``), streaming
upserts (``streaming``) and end-to-end jobs over a folder of input tables
(``plans``).  Every job is declared with the DataFrame API so that Catalyst
prunes columns, pushes filters into the Parquet scan and plans the shuffles.
"""

__version__ = "0.1.0"
