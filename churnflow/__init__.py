"""Churn analytics on Spark: read and validate usage logs, build per-subscriber
features, train and evaluate a random forest, and score subscribers in batch
or as logs stream in."""

__version__ = "0.1.0"
