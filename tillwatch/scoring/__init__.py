"""Upstream risk score evaluation, and fraud model training, validation and serving."""
