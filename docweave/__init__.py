"""docweave: retrieval and question answering over Word files, as Spark jobs.

The library turns a volume of Word files into a chunk table, embeds and indexes
the chunks, retrieves passages for questions and hands them to a pluggable
model.  Every stage is an ordinary DataFrame or Structured Streaming job:

* ``sources``    reading the upload log of the volume and Word files in it
* ``functions``  column expressions (tokens, text cleaning, ids, folders)
* ``operators``  reusable DataFrame -> DataFrame stages (chunk, embed, search,
                 index, prompt, generate, near-duplicates, k-means)
* ``plans``      complete jobs over named input tables
* ``streaming``  the same jobs fed by streams, restartable from a checkpoint
"""

__version__ = "0.1.0"
