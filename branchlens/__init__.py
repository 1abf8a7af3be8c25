"""Branch-review analytics on Spark.

Loads landed place-search and place-details responses, the review and place
tables and a branch directory; cleans and deduplicates them; adds language,
sentiment and topic to each review; builds a star schema with data-quality
checks; and reports ratings, satisfaction trends, sentiment shares and review
volume.  Every job is a DataFrame plan that Spark partitions and shuffles.
"""

__all__ = ["session", "tables"]
