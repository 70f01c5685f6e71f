"""DataFrame-in, DataFrame-out transformations and checks."""
