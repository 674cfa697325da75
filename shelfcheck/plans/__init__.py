"""Audit jobs assembled from the operators: the nightly audit and its reports."""
