"""Transformations from DataFrames to DataFrames or small fitted models; none takes a file path."""
