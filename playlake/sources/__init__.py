"""Readers for raw and typed inputs, and table storage. All paths accept any Hadoop URI."""
