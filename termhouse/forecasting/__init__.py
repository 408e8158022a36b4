"""Forecasts and machine learning models built on historical Silver data."""
