"""Reading, validating and writing the input and result tables."""
