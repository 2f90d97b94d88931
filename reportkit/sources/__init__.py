"""Readers and writers: files, catalog tables, workbooks, dataset files, JDBC."""
