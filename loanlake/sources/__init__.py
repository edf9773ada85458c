"""Readers for the loan-management tables and the partitioned bronze/silver/gold store."""
