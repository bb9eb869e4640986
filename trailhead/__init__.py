"""trailhead: a Spark-native toolkit for personal GPS archives.

Track points, waypoints, named regions and phone location history are plain
DataFrames; every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans the whole chain and pushes filters and
projections down to the Parquet scans.
"""

__version__ = "0.1.0"
