"""stintwise: basketball lineup-impact analytics on Apache Spark.

Play-by-play actions are turned into possessions, ten-player stints and
on-court totals, and regressed on who was playing to give adjusted plus-minus
(APM), ridge-regularised plus-minus (RAPM) and its offensive and defensive
parts.  Every step is a function from DataFrames to a DataFrame; only model
moments sized by the number of players ever leave the executors.

Subpackages:

* ``sources``   -- declared schemas, readers, ingestion and report sinks
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- actions, stints, designs, players, teams, data checks
* ``models``    -- moments, ridge, least squares and cross-validation
* ``plans``     -- end-to-end reports built from the operators
* ``streaming`` -- incremental stint totals with Structured Streaming
"""

__version__ = "0.1.0"
