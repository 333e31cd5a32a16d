"""Column expressions for cleaning and labelling admissions data. None of them uses a Python UDF."""
