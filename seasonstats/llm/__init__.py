"""Preparing a document corpus for language-model training, as Spark jobs.

Every module is one operator with a general interface and a thin
``run_<name>(spark, data_dir)`` query over the tables ``documents``,
``labels``, ``benchmark``, ``embeddings`` or ``conversations``:

* ``quality``     - quality rules with risk-controlled thresholds
* ``copies``      - exact deduplication by chunk recipes
* ``similar``     - near duplicates: word-shingle Jaccard join
* ``repeats``     - repeated passages inside documents
* ``line_chunks`` - repeated runs of lines
* ``token_files`` - token ids in seekable compressed files
* ``bpe``         - BPE encoding and decoding over shared word prefixes
* ``packing``     - packing token ids into training sequences
* ``chat``        - one rendering of a dialogue per participant
* ``toxicity``    - learned lexicon scores
* ``hard_negatives`` - similar vectors of other labels, for contrastive training
* ``personal_data``  - patterns and a trained tagger for personal data
* ``ranked_search``  - the best documents for each of many query texts
"""
