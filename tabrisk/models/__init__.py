"""MLlib classifier training, cross-validation, tuning and persistence."""
