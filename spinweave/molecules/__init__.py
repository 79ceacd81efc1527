"""Molecular DataFrame pipeline: atom pairs, feature engineering and the stacked model."""
