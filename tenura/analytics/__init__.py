"""Descriptive churn reports and dashboard tables.

Every report first aggregates customers into groups. Window functions for ranks and shares then run
over the aggregated rows, never over customer-level data.
"""
