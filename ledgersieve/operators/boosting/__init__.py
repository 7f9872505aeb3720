"""Histogram-based stochastic gradient boosting with log loss (Friedman, 2002), aggregated over all rows in Spark."""
