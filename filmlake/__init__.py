"""filmlake: a Spark-native data lake for film catalogue analytics.

Raw delimited and JSON feeds are standardised into trusted Parquet tables,
merged into a star schema (films, release years, credits and rating facts),
validated, and summarised into dashboard tables. Every step is a DataFrame
transformation that Catalyst plans and Spark executes in parallel.
"""

MISSING_LABEL = "sem registro"
"""Label the star stores where a keyword, genre or gender is unknown."""
