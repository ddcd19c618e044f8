"""Dataset splitting, feature preparation, forest models and metrics for binary classification."""
