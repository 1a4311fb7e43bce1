"""DataFrame operators: each takes DataFrames and knows nothing about where they are stored."""
