"""Aggregate views of features and scores, and the tables behind a review dashboard."""
