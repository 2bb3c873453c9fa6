"""SentencePiece encoding and decoding implemented with joins and aggregations."""
