"""Readers for the raw operator feeds and the external churn file."""
