"""Statements and reconciliations. Each is a DataFrame transformation with an entry point that loads its inputs."""
