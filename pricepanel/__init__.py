"""pricepanel: retail price panel analytics on Spark.

Turns monthly HTML price reports into a partitioned raw Parquet table, cleans
it into a star schema (staging, city dimension, daily fact), computes the
inflation, dispersion and channel-gap marts, answers the dashboard queries
over them and runs the declared data checks before publishing.

Every model is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; :mod:`pricepanel.jobs` wires them to tables stored
in a folder.
"""

__version__ = "0.1.0"
