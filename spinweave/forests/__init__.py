"""Regression forests with a leaf limit and reproducible bootstrap samples, trained in batches."""
