"""Batch jobs that compose sources and operators and write to a store."""
