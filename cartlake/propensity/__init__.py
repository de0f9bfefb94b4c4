"""Propensity modeling for electronics purchases in clickstream events: dataset, features, models and evaluation."""
