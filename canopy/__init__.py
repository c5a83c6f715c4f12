"""Land-cover classification of LiDAR point clouds on Spark.

The package reads point tiles, file listings, run records and scheduler
event logs as Spark DataFrames and expresses every job as DataFrame
transformations or MLlib pipelines:

* ``sources``   - table reads, the file manifest and file-level sampling,
                  run-record files (JSON) in and out.
* ``functions`` - column expressions shared by the jobs (height, vegetation
                  index, validity rules, run names) and small plan helpers.
* ``operators`` - relational jobs over points, tiles, classes, run records,
                  event logs and texts.
* ``plans``     - MLlib jobs: feature assembly, forest training and scoring,
                  the train-and-evaluate run and the fraction sweep.
* ``streaming`` - Structured Streaming versions of the counting jobs.
"""

__version__ = "0.1.0"
