"""Model training, persistence and scoring on DataFrames."""
