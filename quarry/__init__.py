"""quarry: text statistics, workforce questions, road-graph statistics and k-means
clustering as composable Spark DataFrame operators.

Subpackages:

* ``functions``  - column expressions (tokenisers, n-gram fields, point parsing).
* ``sources``    - readers and writers for text, delimited exports and tables.
* ``operators``  - DataFrame -> DataFrame operators, one per question or statistic.
* ``plans``      - runnable queries and jobs over a folder of tables or files.
* ``streaming``  - Structured Streaming and scheduled incremental word counts.
"""

__version__ = "0.1.0"
