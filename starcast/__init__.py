"""starcast: survey reporting and star-rating recommenders as Spark DataFrame jobs.

Subpackages:

- ``functions``  column expressions (text cleaning, number grammar, Java string hash,
  rounding and narrowing rules) shared by every job;
- ``sources``    typed readers for the raw tables, header/reject splitting, CSV sinks;
- ``operators``  DataFrame -> DataFrame building blocks (reports, layouts, dictionaries,
  similarities, recommenders, evaluation);
- ``plans``      whole jobs: ``(spark, folder) -> DataFrame`` and recommender runs that
  take input and output locations;
- ``streaming``  Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"
