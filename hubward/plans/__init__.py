"""Predefined queries. Each takes a SparkSession and the directory containing the Parquet tables.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL for the queries that can be
expressed in SQL.
"""
