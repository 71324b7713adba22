"""courtline: time-ordered feature engineering and outcome modelling for
head-to-head contests, written as Spark DataFrame jobs.

Sub-packages:
    sources    declared schemas, table readers and typed loaders with quarantine
    functions  column expressions (efficiency, text coercion, labels, formatting)
    operators  reusable DataFrame operators (as-of join, sequence windows,
               exact quantiles, latest-version merge, exact-size hash split)
    plans      the jobs: box-score, games, standings, features, reports
    models     MLlib training, tuning, evaluation and scoring
    streaming  Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
