"""Batch jobs that read from and write to a store, and the runner that chains them."""
