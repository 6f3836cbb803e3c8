"""tillroll: retail sales analytics on Spark.

Raw CSV sources of articles, customers, sales channels and sales are landed as
text, cleaned and typed in a stage layer, conformed into dimensions and a
denormalized sales fact, and summarized into monthly reports. Data-quality
checks run as Spark jobs over the built tables.

Subpackages:

* ``functions``: column functions (text cleaning, strict casts, exact shares);
* ``sources``: raw table readers, CSV record assembly and loaders;
* ``operators``: stage, business, report and quality models on DataFrames;
* ``plans``: builds that publish models as views and tables, merges, jobs;
* ``streaming``: continuous ingest of landed files and live monthly sales.
"""

__version__ = "0.1.0"
