"""revlens: Spark jobs for rated review text.

The package cleans and parses review files, builds TF-IDF features, makes
exact seeded train/test splits, fits a linear rating model by full-batch
gradient descent, tokenizes reviews into padded training batches, runs batch
inference with a supplied encoder-decoder Transformer, and keeps review
tables current from a stream of deliveries.

Every job takes and returns Spark DataFrames; the heavy lifting stays in
Spark (joins, aggregations, windows, streaming state). Python runs inside
tasks only where Spark has no built-in operator (sparse gradient passes,
byte-level BPE, Transformer layers), always over Arrow batches.
"""

__version__ = "0.1.0"
