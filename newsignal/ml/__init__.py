"""MLlib feature pipelines, linear-algebra helpers and models."""
