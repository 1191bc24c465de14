"""DataFrame-to-DataFrame operators: windows, features, splits, profiles and metrics."""
