"""Relational building blocks: series, ranking, audits, item sets, graphs."""
