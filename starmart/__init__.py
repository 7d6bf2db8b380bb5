"""starmart: build, check and report on an incident star schema with Spark.

Delivered text feeds are parsed into typed staging tables, dimensions get
reproducible dense surrogate keys, two differently shaped feeds are combined
into one fact table, and the result is checked and reported on by period,
place and category.  Everything is written with the DataFrame API, so the
same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
