"""Training-corpus preparation: filters, deduplication, mixing and packing.

Every module holds one operation over a table of documents (``doc_id``,
``text``, ``source``, ...). Each works on whole texts and whole tables, keeps
its intermediate results in the folder that ``spark.checkpoint.dir`` names,
and never gathers documents on the driver.
"""
