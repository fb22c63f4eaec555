"""Multi-step pipelines that read, clean and write data."""
