"""Training, scoring, comparing and explaining return classifiers."""
