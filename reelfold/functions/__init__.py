"""Column expressions for tokenization, stemming, edit distance, time arithmetic and relevance scoring."""
