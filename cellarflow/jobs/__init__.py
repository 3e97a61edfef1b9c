"""End-to-end jobs that read input paths and write output paths. Run them with ``python -m cellarflow``."""
