"""Churn model training with Spark ML, scoring and score explanations."""
