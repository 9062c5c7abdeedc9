"""Structured Streaming jobs: live monitors over the loan export and upload conversion as
files arrive."""
