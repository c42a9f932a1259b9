"""Baseline classifiers for the research label, with safeguards against data leakage.

They measure how well observable features predict the label and never affect review scores.
"""
