"""Batch jobs that chain operators and write their results under fixed names in an output folder."""
