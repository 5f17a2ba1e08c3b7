"""DataFrame -> DataFrame building blocks of the price history and its analytics."""
