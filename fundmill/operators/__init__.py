"""DataFrame operators. They take and return DataFrames and are independent of where the data is stored."""
