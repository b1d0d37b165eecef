"""Spark analytics for free-to-play game logs.

The package turns three raw logs of a mobile game (gameplay events, ad
events and in-app purchases) into a daily revenue fact, a player dimension
and retention cohorts, and computes monetisation metrics, data-quality
checks, experiment sizing and a sampled event export on top of them.

Layout:

* ``functions``  column expressions (money, ratios, hashes, event params)
* ``sources``    readers and writers (raw logs, shards, marts, exports)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      named reports and jobs that read the tables from a folder
* ``streaming``  the continuously maintained daily revenue fact
"""

__version__ = "0.1.0"
