"""Readers and writers: project tables, landed delimited text, CSV, JDBC and
day-partitioned folders."""
