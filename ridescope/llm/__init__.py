"""Operators of a training-data pipeline over tables of text documents."""
