"""riskframe: credit-risk data preparation, features and evaluation as Spark jobs.

The package is organised by what the code does:

* ``sources``   - reading and writing tables (Parquet, CSV, raw JSON feeds, image folders)
* ``functions`` - reusable column expressions (safe division, finance formulas, statistics)
* ``operators`` - DataFrame -> DataFrame transformations grouped by subject
* ``plans``     - end-to-end jobs that read named tables from a folder and return a result
* ``streaming`` - the raw feed parser run as a Structured Streaming query
"""

__version__ = "0.1.0"
