"""Spark ML models that predict values the rules can't extract. Predictions are never written to published tables."""
