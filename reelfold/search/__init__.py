"""Text indexing and search, implemented as joins between a query table and a postings table."""
