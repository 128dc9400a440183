"""Jobs over the survey, poll and census tables. Each job takes a SparkSession and the
folder holding the tables and returns a DataFrame; the building blocks they share take
and return DataFrames."""
