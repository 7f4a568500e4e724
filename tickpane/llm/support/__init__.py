"""Shared utilities for corpus operators: batching, staging, shuffles and connected components."""
