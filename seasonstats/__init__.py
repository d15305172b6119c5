"""Season-level baseball batting analytics on Spark.

The package turns delivered batting and biography data into typed, keyed
tables and computes batting rates, leaderboards, career and team views,
data-quality reports and correction streams, all as DataFrame plans that
Spark optimizes and distributes.

Layout:

* ``schemas``    - declared table schemas, keys and column groups.
* ``session``    - session settings and the shared work folder.
* ``functions``  - ``Column`` builders (rates, text normalization, CSV fields).
* ``operators``  - reusable ``DataFrame -> DataFrame`` operators (keyed
                   collapse, upsert, ranking, sketches, graph components).
* ``sources``    - readers and writers: source tables, CSV lines, keyed tables.
* ``plans``      - the analytics jobs, one function per published query.
* ``streaming``  - Structured Streaming jobs over the correction stream.
"""

__version__ = "0.1.0"
