"""Explainable review score from 0 to 100, computed from twelve factors in four components."""
