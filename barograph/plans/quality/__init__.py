"""Data quality checks for raw documents, curated rows and consistency across stores."""
