"""Reports and analyses over the stored game tables. They take and return DataFrames."""
