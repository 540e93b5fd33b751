"""linestats: Spark jobs for line-oriented data.

Word counts over stored text files, totals per key from delimited sales
lines, counts per field of rating exports and request statistics from web
access logs, built from Spark SQL column expressions and DataFrame
operators so the same code runs on a laptop or a large cluster.

Layout:

* ``functions``: column expressions (line splitting, tokens, parsers, rules);
* ``sources``: reading tables and text files, writing key-value outputs;
* ``operators``: DataFrame-to-DataFrame building blocks;
* ``plans``: queries over the four input tables and the path-to-path jobs;
* ``streaming``: the same results kept current as input arrives.
"""
