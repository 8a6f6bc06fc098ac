"""tidings: Spark-native processing of daily corporate-announcement events.

The library turns announcement events into a daily digest (one row per event
type and company, with source links and listing type), keeps company status
records ranked, splits article text into clauses, and publishes day-partitioned
tables and CSV reports.  Everything is expressed with DataFrame operations so
Catalyst can prune, push down and plan the shuffles.

Sub-packages:

* ``functions``  column expressions (business day, labels, lexicon, parsing)
* ``sources``    readers and writers (landed text, CSV, JDBC, partitions)
* ``operators``  reusable frame operators (ranking, grouping, graph, sampling)
* ``plans``      the jobs, each a function of (spark, data_root, ...)
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
