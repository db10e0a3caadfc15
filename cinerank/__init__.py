"""cinerank: a PySpark engine for movie-rating prediction, recommendation and model evaluation.

The library is a set of functions from DataFrames to DataFrames:

* ``sources``    read uploaded rating/catalog files, posted rating messages and retrain requests,
                 and write results (CSV, JSON documents);
* ``functions``  column expressions shared by the operators (keyed hashing, seeded noise,
                 field parsing, dot products);
* ``operators``  rating statistics, candidate generation, scoring, top-k recommendation,
                 ALS training, train/holdout splits and holdout evaluation;
* ``streaming``  Structured Streaming jobs that ingest posted ratings, keep item statistics
                 current and refit the model once per micro-batch;
* ``plans``      end-to-end jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
