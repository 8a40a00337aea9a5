"""Model training and selection on tables, on MLlib where it has the model."""
