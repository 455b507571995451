"""DataFrame operators: cleaning, profiling, sampling, features, models and metrics."""
