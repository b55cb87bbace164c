"""Preparing text corpora for language-model training.

Every operator takes a DataFrame and the names of its columns, reads only those
columns (so further columns, whatever their names, do no harm) and returns a
new DataFrame:

* ``secrets``         - credentials in texts, live ones told from copied examples
* ``near_duplicates`` - groups of near-equal documents by MinHash
* ``lines``           - lines that repeat, exactly or with small edits
* ``fingerprints``    - signatures whose collisions estimate weighted Jaccard
* ``languages``       - language spans of mixed-language texts
* ``quality``         - rules and boosted trees over document statistics
* ``urls``            - allow and block rules for web addresses
* ``mixing``          - drawing documents so that sources meet target weights
* ``licenses``        - licence notices of files and of the folders above them
* ``packing``         - fixed-length token sequences of neighbouring documents
* ``queries``         - these jobs over stored tables
"""
