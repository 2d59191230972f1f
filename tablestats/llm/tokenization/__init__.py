"""Encoding and decoding for SentencePiece BPE models, with token IDs identical to the SentencePiece library's."""
