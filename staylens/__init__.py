"""staylens: Spark-native operators and jobs for short-term rental listing analytics.

The package turns raw listing sources (a bulk export, an earlier crawl export and stored
web pages) into validated, cleaned, feature-engineered tables, explores them, trains and
evaluates rating-class models, and scores serving requests, all as DataFrame plans that
Spark distributes.
"""

__version__ = "0.1.0"
