"""Training and scoring for the two hazard classifiers on Spark."""
