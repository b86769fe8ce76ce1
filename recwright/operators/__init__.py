"""Table operators over Spark DataFrames."""
