"""Decision trees and random forests on sparse vectors.

Spark ML's trees densify every row, which at 8000 features and 50 words per document inflates the data
over a hundredfold, and they need a full fit for each configuration and fold. This package trains the
trees of all configurations and folds together, aggregating only the non-zero entries:

- ``forest`` is the entry point: it fits a node table and uses it for prediction and reporting;
- ``specs`` defines the trees that a set of configurations needs, and the random sampling for each;
- ``samples`` stores the rows once, in blocks, and ``routes`` routes them from parent to child nodes;
- ``growth`` runs one pass per batch of open nodes, and ``cells`` computes their counts for each block;
- ``splits`` and ``histograms`` contain the queries that find the best splits.

Results are independent of row order and partitioning, so a retried task or another cluster gives the same trees.
"""
