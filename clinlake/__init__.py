"""clinlake: a Spark library that turns landed health data into checked tables.

Raw hospital claims, patient record bundles and clinical-trial dumps move from
the landing area (bronze) to typed, deduplicated tables (silver) and on to
analysis models (gold), with profiling, quality checks and audit logs along the
way. Everything is a DataFrame transformation planned by Spark.
"""

__version__ = "0.1.0"
