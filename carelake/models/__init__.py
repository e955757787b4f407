"""Churn model training, scoring and versioned model registry."""
