"""Column-level enrichment built from native Spark expressions only.

Nothing here evaluates Python per row: every function returns a Column or a
DataFrame whose new columns stay inside whole-stage code generation.
"""
