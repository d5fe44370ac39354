"""Estimates and models on top of the settlements: sketches, linked accounts, ratings, forecasts and anomalies."""
