"""Readers and writers: ERP tables, CSV folders, the warehouse, the catalog and JDBC."""
