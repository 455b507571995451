"""Column expressions: key hashes, labels, timestamps, weather groups, missing values."""
