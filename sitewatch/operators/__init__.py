"""DataFrame operators: thresholds, sequences, features, incidents, alerts, model."""
