"""Readers and writers: named Parquet tables, CSV case folders, workbook
folders, prompt configurations and matrix sinks."""
