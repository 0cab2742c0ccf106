"""Lightweight predictive models, trained on the full dataset using aggregations and Spark ML."""
