"""The catalogue's document types and the batch pipelines that build, load and audit them."""
