"""Warehouse layers, each implemented as a DataFrame transformation.

raw -> staged -> operational -> daily aggregates and user profiles -> fraud and summary marts
"""
