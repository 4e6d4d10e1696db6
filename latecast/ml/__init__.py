"""Late-delivery classifier: preprocessing, training, persistence, scoring and explainability."""
