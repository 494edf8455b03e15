"""Imputation, projection, clustering and the return model."""
