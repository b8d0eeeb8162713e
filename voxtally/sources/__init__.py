"""Declared table schemas, typed readers, and table versions committed together."""
