"""Structured Streaming jobs over arriving raw bars.

Sources are folders that receive Parquet files of raw bars (schema
:data:`candela.schema.RAW_SCHEMA`) in arrival order. Every job keeps its
progress in a checkpoint folder, so a stop followed by a restart resumes
where it left off with no row lost or doubled.
"""
