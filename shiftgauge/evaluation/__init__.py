"""Classifier evaluation from prediction logs."""
