"""DataFrame-in, DataFrame-out operators.

A dense matrix is a DataFrame with a unique `row_id` and `features array<double>`. Unless documented otherwise,
operators only use rows whose features are all finite and whose length matches the model's width.
"""
