"""Operators that prepare a corpus for training language models.

=========================  =====================================================================
``extraction``             Main content extraction from web pages using tag-path ratios
``urls``                   URL allowlist and blocklist filtering with a Bloom filter cascade
``language``               Language identification from text, markup, suffix and host signals
``line_chunks``            Deduplication of content-defined chunks of lines
``simhash``                Near-duplicate text detection using SimHash and BK-trees
``embedding_duplicates``   Near-duplicate embedding detection using cover trees
``likelihood``             Masked pseudo-likelihood under a network trained on the corpus
``neighbours``             Approximate maximum inner product search via adaptive dimension scan
``byte_bpe``               Byte-level BPE encoding and decoding
``packing``                Sequence packing of related documents using BM25 retrieval
``queries``                Queries that apply each operator to a full warehouse table
=========================  =====================================================================

The remaining modules provide supporting data structures. Nothing else in the library imports this
package. Operators that add columns overwrite columns of the same name and preserve all others.
"""
