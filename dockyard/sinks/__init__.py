"""Writers that publish DataFrames to files, catalog tables and databases."""
