"""DataFrame operators: ordering, statistics, features, models, matrices."""
