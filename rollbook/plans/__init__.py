"""The jobs. Each module builds its results from DataFrames and ends in entry points that read a data folder."""
