"""DataFrame operators: windows, features, grids, vocabulary, sampling,
metrics, models and scoring."""
