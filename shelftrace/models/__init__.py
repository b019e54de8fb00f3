"""Warehouse models: staging view, SCD Type 2 dimension, snapshot fact tables and price mart."""
