"""Operators: ratings, merges, splits, scoring, top-k, models and stores."""
