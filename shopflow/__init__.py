"""shopflow: e-commerce clickstream, sales and ad-stream analytics on PySpark.

Layout:

* ``sources``   - declared table schemas, readers and writers (files, catalog, JDBC).
* ``functions`` - column expressions: time parsing, id lists, bucket labels, shares.
* ``operators`` - DataFrame-to-DataFrame building blocks (sessions, ranking, sequences).
* ``plans``     - end-to-end jobs that read a folder of tables and return a result.
* ``streaming`` - Structured Streaming jobs: word counts, blacklist filter, ad clicks.
"""

__version__ = "0.1.0"
