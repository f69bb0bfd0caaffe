"""Readers and writers: Parquet tables, JSON Lines, day buckets, topic and document stand-ins."""
