"""Idempotent end-to-end jobs. Each reads its inputs, writes its outputs and reports the results."""
