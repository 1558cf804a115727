"""DataFrame operators for profiling, cleaning and feature engineering."""
