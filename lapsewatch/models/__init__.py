"""Feature encoders, classifiers, hyperparameter tuning and model persistence."""
