"""Sentiment scorers and statistical models fitted on prices and news."""
